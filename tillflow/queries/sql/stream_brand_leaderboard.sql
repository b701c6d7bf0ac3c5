WITH sums AS (
    SELECT timezone('UTC', create_time)::DATE AS dt, tm_id, count(*) AS lines,
           coalesce(sum(sku_num * order_price), 0)::DECIMAL(28, 2) AS gross
    FROM enriched_lines
    WHERE tm_id IS NOT NULL AND create_time IS NOT NULL
    GROUP BY ALL
)
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY gross DESC, tm_id))::INT AS place, tm_id, lines, gross
FROM sums
QUALIFY place <= 10
