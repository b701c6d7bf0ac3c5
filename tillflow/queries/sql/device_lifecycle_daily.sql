WITH days AS (
    SELECT dt, count(*) AS active_devices, count(*) FILTER (previous IS NULL) AS new_devices,
           count(*) FILTER (previous = dt - 1) AS retained_devices,
           count(*) FILTER (previous < dt - 1) AS returned_devices
    FROM (SELECT dt, lag(dt) OVER (PARTITION BY mid ORDER BY dt) AS previous FROM device_days)
    GROUP BY dt
)
SELECT today.*, coalesce(yesterday.active_devices, 0) - today.retained_devices AS lapsed_devices
FROM days today LEFT JOIN days yesterday ON yesterday.dt = today.dt - 1
