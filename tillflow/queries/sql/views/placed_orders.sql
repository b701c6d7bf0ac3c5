SELECT *,
       timezone('UTC', create_time)::DATE AS dt,
       strftime(timezone('UTC', create_time), '%H') AS hr,
       timezone('UTC', arrived_at)::DATE AS arrival_dt,
       epoch_us(arrived_at) // 5000000 AS slot
FROM order_info
WHERE id IS NOT NULL AND create_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
