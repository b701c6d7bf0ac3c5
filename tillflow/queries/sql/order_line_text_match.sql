SELECT id, order_id, sku_name,
       len(list_intersect(regexp_extract_all(lower(sku_name), '[\pL\pN][\pL\pN\pM]*'), ['red', 'kettle']))::INT
           AS matched
FROM order_lines
WHERE matched > 0
