SELECT id, spu_id, price, sku_name, tm_id, category3_id, create_time, category3_name, spu_name, tm_name, seq
FROM stored_skus
