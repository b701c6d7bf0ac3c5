WITH steps AS (
    SELECT o.id AS order_id, o.arrived_at AS order_at, l.arrived_at AS line_at, count(l.id) OVER so_far AS lines,
           coalesce(sum(l.gross) OVER so_far, 0)::DECIMAL(28, 2) AS running,
           coalesce(l.id IS NOT NULL AND running = o.original_total_amount, false) AS adds_up
    FROM placed_orders o
    LEFT JOIN order_lines l ON l.order_id = o.id AND abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 600000000
    WINDOW so_far AS (PARTITION BY o.id ORDER BY l.arrived_at, l.id)
)
SELECT order_id, CASE WHEN adds_up THEN 'complete' ELSE 'timed_out' END AS status,
       CASE WHEN adds_up THEN greatest(order_at, line_at) ELSE order_at + INTERVAL 600 SECONDS END AS decided_at,
       lines, running AS gross
FROM steps
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY adds_up DESC, CASE WHEN adds_up THEN lines ELSE -lines END) = 1
