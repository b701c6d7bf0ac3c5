WITH added AS (
    SELECT dt, arrival_dt AS known_on, count(*) AS orders_added,
           coalesce(sum(final_total_amount), 0)::DECIMAL(28, 2) AS amount_added
    FROM placed_orders
    GROUP BY ALL
)
SELECT *, (sum(orders_added) OVER closes)::BIGINT AS orders_known,
       (sum(amount_added) OVER closes)::DECIMAL(28, 2) AS amount_known
FROM added
WINDOW closes AS (PARTITION BY dt ORDER BY known_on)
