SELECT (3 - bit_count(grouping(c.category2_id, s.category3_id, s.spu_id)))::INT AS depth,
       c.category2_id, s.category3_id, s.spu_id,
       count(*) AS lines, coalesce(sum(a.final_detail_amount), 0)::DECIMAL(28, 2) AS amount
FROM shares a LEFT JOIN current_skus s ON s.id = a.sku_id LEFT JOIN current_categories c ON c.id = s.category3_id
GROUP BY ROLLUP (c.category2_id, s.category3_id, s.spu_id)
HAVING count(*) > 0
