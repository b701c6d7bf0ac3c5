WITH sums AS (
    SELECT a.dt, s.spu_id, p.spu_name, coalesce(sum(a.final_detail_amount), 0)::DECIMAL(28, 2) AS amount
    FROM shares a JOIN current_skus s ON s.id = a.sku_id LEFT JOIN current_spus p ON p.id = s.spu_id
    WHERE s.spu_id IS NOT NULL
    GROUP BY ALL
)
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY amount DESC, spu_id))::INT AS place, spu_id, spu_name, amount
FROM sums
QUALIFY place <= 10
