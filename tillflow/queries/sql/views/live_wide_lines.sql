SELECT a.pairing, a.order_detail_id, a.order_id, o.order_status, o.create_time, o.user_id, l.sku_id,
       l.order_price AS sku_price, l.sku_num, l.sku_name, o.benefit_reduce_amount, o.original_total_amount,
       o.feight_fee, o.final_total_amount, a.final_detail_amount, o.if_first_order, o.province_name,
       o.province_area_code, o.user_age_group, o.user_gender, a.dt,
       l.spu_id, l.tm_id, l.category3_id, l.spu_name, l.tm_name, l.category3_name
FROM allocations a JOIN enriched_orders o ON o.id = a.order_id JOIN enriched_lines l ON l.id = a.order_detail_id
