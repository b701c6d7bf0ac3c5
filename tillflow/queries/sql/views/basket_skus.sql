SELECT DISTINCT order_id, sku_id FROM order_lines WHERE sku_id IS NOT NULL
