WITH probes AS (
    SELECT 'user' AS dimension, id, user_id AS key, arrived_at, arrival_dt FROM placed_orders
    UNION ALL SELECT 'province', id, province_id, arrived_at, arrival_dt FROM placed_orders
    UNION ALL SELECT 'sku', id, sku_id, arrived_at, arrival_dt FROM order_lines
), changes AS (
    SELECT 'user' AS dimension, id AS key, seq, arrived_at, change_type FROM user_info
    UNION ALL SELECT 'province', id, seq, arrived_at, change_type FROM base_province
    UNION ALL SELECT 'sku', id, seq, arrived_at, change_type FROM sku_info
), judged AS (
    SELECT p.arrival_dt AS dt, p.dimension, p.key,
           CASE WHEN p.key IS NULL THEN 'no_key'
                WHEN count(c.seq) = 0 THEN 'unknown'
                WHEN bool_and(c.arrived_at > p.arrived_at) THEN 'late'
                WHEN arg_max_null(c.change_type, c.seq) FILTER (c.arrived_at <= p.arrived_at) = 'delete' THEN 'deleted'
                ELSE 'found' END AS status
    FROM probes p LEFT JOIN changes c ON c.dimension = p.dimension AND c.key = p.key
    GROUP BY p.dimension, p.id, p.key, p.arrival_dt
)
SELECT dt, dimension, status, count(*) AS facts, count(DISTINCT key) AS distinct_keys FROM judged GROUP BY ALL
