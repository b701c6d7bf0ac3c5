WITH deliveries AS (
    SELECT DISTINCT seq, order_id, id, sku_id, arrived_at FROM order_detail WHERE id IS NOT NULL AND order_id IS NOT NULL
), pauses AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY order_id ORDER BY arrived_at, seq)) AS idle
    FROM deliveries
), memories AS (
    SELECT *, count(*) FILTER (idle > 600000000) OVER (PARTITION BY order_id ORDER BY arrived_at, seq) AS expiries
    FROM pauses
)
SELECT seq, order_id, id, sku_id, arrived_at
FROM memories
QUALIFY row_number() OVER (PARTITION BY order_id, expiries, id ORDER BY arrived_at, seq) = 1
