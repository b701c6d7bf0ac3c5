WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets FROM basket_skus)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_skus) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets
HAVING count(*) >= 2
