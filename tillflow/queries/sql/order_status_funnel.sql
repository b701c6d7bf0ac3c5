WITH reports AS (
    SELECT TRY_CAST(data ->> 'id' AS BIGINT) AS id, data ->> 'order_status' AS order_status,
           try_strptime(data ->> 'create_time', '%Y-%m-%d %H:%M:%S') AS placed_at, arrived_at
    FROM envelopes
    WHERE table_name = 'order_info' AND change_type IN ('insert', 'update')
), reached AS (
    SELECT placed_at::DATE AS dt, id, order_status, min(floor(epoch(arrived_at)) - epoch(placed_at)) AS seconds,
           count(DISTINCT id) OVER (PARTITION BY dt) AS day_orders
    FROM reports
    WHERE id IS NOT NULL AND order_status IS NOT NULL AND placed_at IS NOT NULL
    GROUP BY dt, id, order_status
)
SELECT dt, order_status, count(*) AS orders, median(seconds) AS median_seconds, avg(seconds) AS mean_seconds,
       count(*) / day_orders AS share
FROM reached
GROUP BY dt, order_status, day_orders
