SELECT hr,
       nullif(count(*) FILTER (dt = DATE '2024-01-14'), 0) AS yesterday,
       nullif(count(*) FILTER (dt = DATE '2024-01-15'), 0) AS today
FROM device_days
WHERE dt IN (DATE '2024-01-14', DATE '2024-01-15')
GROUP BY hr
