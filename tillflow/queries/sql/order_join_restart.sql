SELECT l.id AS order_detail_id, l.order_id, greatest(o.arrived_at, l.arrived_at) AS paired_at,
       least(o.arrived_at, l.arrived_at) < TIMESTAMPTZ '2024-01-15 20:00:10+00'
           AND paired_at >= TIMESTAMPTZ '2024-01-15 20:00:10+00' AS spans_stop
FROM order_lines l JOIN placed_orders o ON o.id = l.order_id
WHERE abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 600000000
