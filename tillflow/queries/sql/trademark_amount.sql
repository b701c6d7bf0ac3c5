SELECT a.dt, s.tm_id, b.tm_name, count(*) AS lines, coalesce(sum(a.final_detail_amount), 0)::DECIMAL(28, 2) AS amount
FROM shares a LEFT JOIN current_skus s ON s.id = a.sku_id LEFT JOIN current_brands b ON b.tm_id = s.tm_id
GROUP BY ALL
