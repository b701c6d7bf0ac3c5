WITH checked AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document FROM cdc_event
), opened AS (
    SELECT *, document ->> 'table' AS table_name, document ->> 'type' AS stated_type,
           nullif((document -> 'data')::VARCHAR, 'null') AS data
    FROM checked
)
SELECT seq, arrived_at, body, table_name, data,
       CASE WHEN table_name IS NOT NULL THEN stated_type END AS change_type,
       CASE WHEN table_name IS NULL THEN 'malformed'
            WHEN coalesce(length(data), 0) <= 3 THEN 'no_data'
            WHEN table_name IN ('order_info', 'order_detail') AND stated_type = 'insert' THEN 'routed'
            WHEN table_name IN ('base_province', 'user_info', 'sku_info', 'base_trademark', 'base_category3', 'spu_info')
                THEN 'routed'
            ELSE 'filtered' END AS outcome
FROM opened
