WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT order_id, category3_id
    FROM basket_skus JOIN current_skus ON id = sku_id
    WHERE category3_id IS NOT NULL
), overall AS MATERIALIZED (
    SELECT count(DISTINCT order_id) AS n FROM members
), occurrences AS (
    SELECT order_id, [category3_id] AS ids FROM members
    UNION ALL
    SELECT order_id, list_append(ids, category3_id)
    FROM occurrences JOIN members USING (order_id), overall
    WHERE category3_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, category3_id) >= greatest(10, 0.002 * n)
)
SELECT array_to_string(ids, ',') AS categories, len(ids)::INT AS set_size, count(*) AS baskets, count(*) / n AS support
FROM occurrences, overall
WHERE len(ids) > 1
GROUP BY ids, n
