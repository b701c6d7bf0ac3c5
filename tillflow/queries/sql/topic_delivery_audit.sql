WITH received AS (
    SELECT 'log_request' AS topic, seq, arrived_at FROM log_request
    UNION ALL SELECT 'cdc_event', seq, arrived_at FROM cdc_event
    UNION ALL SELECT 'app_log', seq, arrived_at FROM app_log
    UNION ALL SELECT 'order_info', seq, arrived_at FROM order_info
    UNION ALL SELECT 'order_detail', seq, arrived_at FROM order_detail
    UNION ALL SELECT 'base_province', seq, arrived_at FROM base_province
    UNION ALL SELECT 'user_info', seq, arrived_at FROM user_info
    UNION ALL SELECT 'sku_info', seq, arrived_at FROM sku_info
    UNION ALL SELECT 'base_trademark', seq, arrived_at FROM base_trademark
    UNION ALL SELECT 'base_category3', seq, arrived_at FROM base_category3
    UNION ALL SELECT 'spu_info', seq, arrived_at FROM spu_info
), steps AS (
    SELECT topic, arrived_at, count(*) - 1 AS copies,
           epoch_ms(arrived_at) - max(epoch_ms(arrived_at)) OVER (
               PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS advance
    FROM received
    GROUP BY topic, seq, arrived_at
)
SELECT topic, timezone('UTC', arrived_at)::DATE AS dt, count(*) AS messages, sum(copies)::BIGINT AS copies,
       greatest(max(-advance), 0) AS worst_disorder_ms, greatest(max(advance), 0) AS longest_pause_ms
FROM steps
GROUP BY ALL
