WITH profiles AS (
    SELECT user_id, (DATE '2024-01-31' - max(dt))::INT AS recency_days, count(*) AS orders,
           coalesce(sum(final_total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM placed_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM profiles
