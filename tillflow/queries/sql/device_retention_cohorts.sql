WITH cohorts AS (
    SELECT mid, min(dt) AS cohort_dt, count(*) OVER (PARTITION BY min(dt)) AS cohort_size FROM device_days GROUP BY mid
)
SELECT cohort_dt, (dt - cohort_dt)::INT AS day_offset, count(*) AS devices, cohort_size,
       count(*) / cohort_size AS retention
FROM device_days JOIN cohorts USING (mid)
GROUP BY cohort_dt, dt, cohort_size
