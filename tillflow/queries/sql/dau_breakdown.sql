SELECT dt, ['ar,ch,vc', 'ar,ch', 'ar,vc', 'ar', 'ch,vc', 'ch', 'vc', 'all'][grouping(ar, ch, vc) + 1] AS grouped_by,
       ar, ch, vc, count(*) AS devices
FROM device_days
GROUP BY dt, CUBE (ar, ch, vc)
