SELECT a.order_detail_id, a.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
       l.order_price AS sku_price, l.sku_num, l.sku_name, o.benefit_reduce_amount, o.original_total_amount,
       o.feight_fee, o.final_total_amount, a.final_detail_amount, o.if_first_order, p.name AS province_name,
       p.area_code AS province_area_code, u.age_group AS user_age_group, u.gender_name AS user_gender, o.dt,
       s.spu_id, s.tm_id, s.category3_id, s.spu_name, s.tm_name, s.category3_name
FROM shares a
JOIN flagged_orders o ON o.id = a.order_id
JOIN order_lines l ON l.id = a.order_detail_id
LEFT JOIN current_provinces p ON p.id = o.province_id
LEFT JOIN current_users u ON u.id = o.user_id
LEFT JOIN stored_skus s ON s.id = l.sku_id
