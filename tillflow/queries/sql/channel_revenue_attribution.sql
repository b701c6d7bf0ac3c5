WITH credited AS (
    SELECT o.dt, l.ts IS NOT NULL AS attributed, l.ch, o.final_total_amount
    FROM placed_orders o
    LEFT JOIN launches l
        ON l.uid = o.user_id::VARCHAR AND epoch_us(o.create_time) - l.ts::HUGEINT * 1000 BETWEEN 0 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY l.ts DESC, l.seq) = 1
)
SELECT dt, attributed, ch, count(*) AS orders, coalesce(sum(final_total_amount), 0)::DECIMAL(28, 2) AS amount
FROM credited
GROUP BY ALL
