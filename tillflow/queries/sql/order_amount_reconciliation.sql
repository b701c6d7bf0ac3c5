WITH sums AS (SELECT order_id, count(*) AS lines, sum(gross) AS gross FROM order_lines GROUP BY order_id)
SELECT o.id AS order_id, coalesce(s.lines, 0) AS lines, coalesce(s.gross, 0)::DECIMAL(28, 2) AS gross,
       (original_total_amount - coalesce(s.gross, 0))::DECIMAL(28, 2) AS gross_diff,
       (final_total_amount::DECIMAL(28, 2) - original_total_amount + benefit_reduce_amount - feight_fee)::DECIMAL(28, 2)
           AS paid_diff
FROM placed_orders o LEFT JOIN sums s ON s.order_id = o.id
WHERE gross_diff IS DISTINCT FROM 0 OR paid_diff IS DISTINCT FROM 0
