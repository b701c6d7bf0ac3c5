WITH states AS (
    SELECT id, seq, arrived_at,
           struct_pack(spu_id, price, sku_name, tm_id, category3_id,
                       deleted := change_type IS NOT DISTINCT FROM 'delete') AS state
    FROM sku_info
    WHERE id IS NOT NULL
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq)
)
SELECT id, (row_number() OVER history)::INT AS version, state.*,
       arrived_at AS valid_from, lead(arrived_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY seq)
