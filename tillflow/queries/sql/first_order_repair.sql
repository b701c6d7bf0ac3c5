SELECT user_id, live.id AS flagged_order_id, placed.id AS true_order_id, live.dt AS flagged_dt, placed.dt AS true_dt
FROM flagged_orders live JOIN flagged_orders placed USING (user_id)
WHERE live.live_flag = '1' AND placed.if_first_order = '1' AND live.id <> placed.id
