-- Every line's share under each way of pairing: over the whole history, and by either live join.
WITH paired AS (
    SELECT pairing, l.id AS order_detail_id, l.order_id, l.sku_id, l.gross, o.user_id, o.dt, o.hr,
           o.final_total_amount AS paid, o.original_total_amount AS original,
           greatest(o.arrived_at, l.arrived_at) AS paired_at,
           CASE WHEN pairing = 'history' THEN 0 ELSE greatest(o.slot, l.slot) END AS turn,
           (paid::DECIMAL(38, 2) * 100)::HUGEINT * (gross::DECIMAL(38, 2) * 100)::HUGEINT * sign(original) AS product,
           abs(original::DECIMAL(38, 2) * 100)::HUGEINT AS whole,
           2 * product + whole AS shifted
    FROM order_lines l JOIN placed_orders o ON o.id = l.order_id,
         (VALUES ('history'), ('window'), ('buffer')) AS pairings(pairing)
    WHERE pairing = 'history'
       OR pairing = 'window' AND abs(o.slot - l.slot) <= 2
       OR pairing = 'buffer' AND abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 600000000
), proportional AS (
    SELECT *,
           CASE WHEN whole <> 0 THEN shifted // (2 * whole) - (shifted % (2 * whole) < 0)::INT
                WHEN product = 0 AND gross = 0 THEN 0 END::DECIMAL(36, 0) * 0.01 AS share,
           coalesce(product IS NOT NULL AND original = sum(gross) OVER (
               PARTITION BY pairing, order_id ORDER BY turn, order_detail_id), false) AS meets_total
    FROM paired
)
SELECT *,
       meets_total AND NOT coalesce(bool_or(meets_total) OVER earlier, false) AS closes,
       TRY_CAST(CASE WHEN closes THEN paid - coalesce(sum(share) OVER earlier, 0) ELSE share END AS DECIMAL(18, 2))
           AS final_detail_amount
FROM proportional
WINDOW earlier AS (
    PARTITION BY pairing, order_id ORDER BY turn, order_detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
