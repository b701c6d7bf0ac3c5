WITH maps AS (
    SELECT dt, string_agg(format('"{}":{}', hr, devices), ',' ORDER BY hr) AS entries
    FROM (SELECT dt, hr, count(*) AS devices FROM device_days GROUP BY dt, hr)
    GROUP BY dt
)
SELECT coalesce(today.dt, yesterday.dt + 1) AS dt,
       concat('{"yesterday":{', yesterday.entries, '},"today":{', today.entries, '}}') AS reply
FROM maps today FULL JOIN maps yesterday ON yesterday.dt + 1 = today.dt
