SELECT 1 AS place, 'dau' AS id, '新增日活' AS name, count(*)::DECIMAL(28, 2) AS value
FROM device_days WHERE dt = DATE '2024-01-15'
UNION ALL
SELECT 2, 'new_mid', '新增设备', count(*)
FROM (SELECT mid FROM device_days GROUP BY mid HAVING min(dt) = DATE '2024-01-15')
UNION ALL
SELECT 3, 'order_amount', '新增交易额', coalesce(sum(final_detail_amount), 0)::DECIMAL(28, 2)
FROM live_wide_lines WHERE pairing = 'window' AND dt = DATE '2024-01-15'
