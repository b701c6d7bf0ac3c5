SELECT s.*,
       (SELECT arg_max_null(p.name, p.seq) FROM base_category3 p
        WHERE p.id = s.category3_id AND p.arrived_at <= s.arrived_at) AS category3_name,
       (SELECT arg_max_null(p.spu_name, p.seq) FROM spu_info p
        WHERE p.id = s.spu_id AND p.arrived_at <= s.arrived_at) AS spu_name,
       (SELECT arg_max_null(p.tm_name, p.seq) FROM base_trademark p
        WHERE p.tm_id = s.tm_id AND p.arrived_at <= s.arrived_at) AS tm_name
FROM sku_info s
WHERE s.id IS NOT NULL
