WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.sku_id AS source, b.sku_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.sku_id) AS chance
    FROM basket_skus a JOIN basket_skus b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY a.sku_id, b.sku_id
), nodes AS MATERIALIZED (
    SELECT source AS sku_id, count(*) AS neighbours, 1 / count(*) OVER () AS even_score FROM links GROUP BY source
), scores AS (
    SELECT 0 AS iteration, sku_id, even_score, even_score AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, even_score, 0.15 * even_score + 0.85 * sum(score * chance)
    FROM scores JOIN links ON source = sku_id
    WHERE iteration < 20
    GROUP BY iteration, target, even_score
)
SELECT sku_id, neighbours, score FROM scores JOIN nodes USING (sku_id) WHERE iteration = 20
