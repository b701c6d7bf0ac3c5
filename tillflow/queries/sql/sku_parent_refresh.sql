WITH compared AS (
    SELECT s.id AS sku_id, 'category3' AS parent, s.category3_id AS parent_id,
           s.category3_name AS stored_name, p.name AS current_name
    FROM stored_skus s LEFT JOIN current_categories p ON p.id = s.category3_id
    UNION ALL
    SELECT s.id, 'spu', s.spu_id, s.spu_name, p.spu_name FROM stored_skus s LEFT JOIN current_spus p ON p.id = s.spu_id
    UNION ALL
    SELECT s.id, 'trademark', s.tm_id, s.tm_name, p.tm_name FROM stored_skus s LEFT JOIN current_brands p USING (tm_id)
)
SELECT * FROM compared WHERE stored_name IS DISTINCT FROM current_name
