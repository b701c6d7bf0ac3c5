SELECT *,
       TRY_CAST(sku_num::DECIMAL(20, 0) * order_price AS DECIMAL(28, 2)) AS gross,
       timezone('UTC', arrived_at)::DATE AS arrival_dt,
       epoch_us(arrived_at) // 5000000 AS slot
FROM order_detail
WHERE id IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
