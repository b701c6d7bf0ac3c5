SELECT o.dt, o.province_id, p.name AS province_name, p.iso_3166_2 AS province_3166_2_code, count(*) AS orders,
       count(DISTINCT o.user_id) AS buyers, coalesce(sum(o.final_total_amount), 0)::DECIMAL(28, 2) AS amount
FROM placed_orders o LEFT JOIN current_provinces p ON p.id = o.province_id
GROUP BY ALL
