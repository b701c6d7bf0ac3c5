WITH partners AS (SELECT order_id, order_detail_id FROM allocations WHERE pairing = 'buffer')
SELECT 'order' AS side, id, id AS order_id, arrived_at + INTERVAL 600 SECONDS AS expired_at
FROM placed_orders WHERE id NOT IN (SELECT order_id FROM partners)
UNION ALL
SELECT 'line', id, order_id, arrived_at + INTERVAL 600 SECONDS
FROM order_lines WHERE id NOT IN (SELECT order_detail_id FROM partners)
