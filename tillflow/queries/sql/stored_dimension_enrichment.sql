WITH facts AS (
    SELECT 'order' AS side, id, arrived_at, province_id, user_id, NULL AS sku_id FROM placed_orders
    UNION ALL
    SELECT 'line', id, arrived_at, NULL, NULL, sku_id FROM order_lines
), phased AS (
    SELECT *, TIMESTAMPTZ '2024-01-15 00:00:00+00' AS cut, if(arrived_at < cut, 1, 2) AS phase,
           if(phase = 1, cut, 'infinity') AS known_until
    FROM facts
)
SELECT f.side, f.id, f.phase, p.name AS province_name, p.area_code AS province_area_code,
       p.iso_3166_2 AS province_3166_2_code, u.age_group AS user_age_group, u.gender_name AS user_gender,
       s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
FROM phased f
LEFT JOIN base_province p ON p.id = f.province_id AND p.arrived_at < f.known_until
LEFT JOIN labelled_user_changes u ON u.id = f.user_id AND u.arrived_at < f.known_until
LEFT JOIN named_sku_changes s ON s.id = f.sku_id AND s.arrived_at < f.known_until
QUALIFY row_number() OVER (PARTITION BY f.side, f.id ORDER BY p.seq DESC, u.seq DESC, s.seq DESC) = 1
