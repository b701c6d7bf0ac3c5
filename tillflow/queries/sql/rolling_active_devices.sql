SELECT day.dt, count(DISTINCT mid) FILTER (active.dt = day.dt) AS dau,
       count(DISTINCT mid) FILTER (active.dt > day.dt - 7) AS wau, count(DISTINCT mid) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT dt FROM device_days) AS day JOIN device_days active ON active.dt BETWEEN day.dt - 29 AND day.dt
GROUP BY day.dt
