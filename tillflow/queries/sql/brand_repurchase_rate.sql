WITH buyers AS (
    SELECT date_trunc('month', o.dt)::DATE AS month_start, s.tm_id, o.user_id, count(DISTINCT o.id) AS orders
    FROM order_lines l JOIN placed_orders o ON o.id = l.order_id JOIN current_skus s ON s.id = l.sku_id
    WHERE s.tm_id IS NOT NULL AND o.user_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, tm_id, count(*) AS buyers, count(*) FILTER (orders >= 2) AS repeat_buyers,
       repeat_buyers / count(*) AS repurchase_rate
FROM buyers
GROUP BY month_start, tm_id
