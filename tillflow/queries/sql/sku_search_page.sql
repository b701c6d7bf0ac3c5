SELECT (row_number() OVER (ORDER BY price NULLS LAST, id))::INT AS place, id, sku_name, price
FROM current_skus
WHERE list_contains(regexp_extract_all(lower(sku_name), '[\pL\pN][\pL\pN\pM]*'), 'red')
QUALIFY place <= 20
