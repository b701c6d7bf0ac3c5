WITH runs AS (
    SELECT mid, count(*) AS days, min(dt) AS first_dt, max(dt) AS last_dt
    FROM (SELECT mid, dt, dt - (row_number() OVER (PARTITION BY mid ORDER BY dt))::INT AS run FROM device_days)
    GROUP BY mid, run
)
SELECT mid, sum(days)::INT AS active_days, count(*)::INT AS streaks, max(days)::INT AS longest_days,
       first(first_dt ORDER BY days DESC, first_dt) AS longest_start, max(last_dt) AS last_dt
FROM runs
GROUP BY mid
