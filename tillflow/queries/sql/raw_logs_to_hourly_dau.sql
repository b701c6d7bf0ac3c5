WITH kept AS (
    SELECT dt, arg_min(hr, seq) AS hr FROM parsed_logs WHERE is_launch AND mid <> '' AND ts IS NOT NULL GROUP BY dt, mid
)
SELECT dt, hr, count(*) AS devices, (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS day_devices
FROM kept
GROUP BY dt, hr
