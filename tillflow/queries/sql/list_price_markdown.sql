WITH listed AS (
    SELECT l.sku_id, l.order_price, l.gross, s.price, l.sku_num * s.price AS list_gross,
           l.gross IS NOT NULL AND s.price IS NOT NULL AS priced
    FROM order_lines l LEFT JOIN sku_info s ON s.id = l.sku_id AND s.arrived_at <= l.create_time
    WHERE l.sku_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY s.seq DESC) = 1
)
SELECT sku_id, count(*) AS lines, count(*) FILTER (priced) AS priced_lines,
       count(*) FILTER (priced AND order_price < price) AS marked_down_lines,
       coalesce(sum(list_gross) FILTER (priced), 0)::DECIMAL(28, 2) AS list_amount,
       coalesce(sum(gross) FILTER (priced), 0)::DECIMAL(28, 2) AS charged_amount
FROM listed
GROUP BY sku_id
