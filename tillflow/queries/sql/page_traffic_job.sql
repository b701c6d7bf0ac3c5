WITH events AS MATERIALIZED (
    SELECT * FROM parsed_logs WHERE NOT is_launch AND mid <> '' AND ts IS NOT NULL
), page_views AS (
    SELECT dt, mid, body ->> '$.page.page_id' AS page_id,
           TRY_CAST(regexp_extract(body ->> '$.page.stay_s', '^[0-9]+$') AS INTEGER) AS stay
    FROM events
    WHERE json_type(body, '$.page.page_id') = 'VARCHAR' AND page_id <> ''
    QUALIFY row_number() OVER (PARTITION BY mid, ts, page_id ORDER BY seq) = 1
)
SELECT dt, page_id, count(*) AS views, count(DISTINCT mid) AS devices, coalesce(sum(stay), 0)::BIGINT AS stay_seconds
FROM page_views
GROUP BY ALL
