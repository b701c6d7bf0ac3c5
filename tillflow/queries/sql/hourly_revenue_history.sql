WITH hours AS (
    SELECT dt, hr, coalesce(sum(final_detail_amount), 0)::DECIMAL(28, 2) AS amount FROM shares GROUP BY dt, hr
)
SELECT *, (sum(amount) OVER (PARTITION BY dt ORDER BY hr))::DECIMAL(28, 2) AS amount_so_far,
       (sum(amount) OVER (PARTITION BY dt))::DECIMAL(28, 2) AS day_amount
FROM hours
