SELECT coalesce(o.id, l.order_id) AS order_id, l.id AS order_detail_id,
       CASE WHEN o.id IS NULL THEN 'line_only' WHEN l.id IS NULL THEN 'order_only' ELSE 'matched' END AS status,
       o.user_id, o.final_total_amount, l.sku_id
FROM placed_orders o FULL JOIN order_lines l ON l.order_id = o.id
