WITH cohorts AS (
    SELECT user_id, min(dt) AS cohort_dt, count(*) OVER (PARTITION BY min(dt)) AS cohort_size
    FROM flagged_orders
    WHERE is_new_buyer
    GROUP BY user_id
), weeks AS (
    SELECT cohort_dt, ((dt - cohort_dt) // 7)::INT AS week, cohort_size, count(DISTINCT user_id) AS buyers,
           count(*) AS orders, coalesce(sum(final_total_amount), 0)::DECIMAL(28, 2) AS amount
    FROM placed_orders JOIN cohorts USING (user_id)
    GROUP BY ALL
)
SELECT *, (sum(amount) OVER (PARTITION BY cohort_dt ORDER BY week))::DECIMAL(28, 2) AS amount_so_far FROM weeks
