WITH entries AS (
    SELECT a.dt, s.tm_id, 1 AS lines, NULL AS live, a.final_detail_amount AS whole
    FROM shares a LEFT JOIN current_skus s ON s.id = a.sku_id
    UNION ALL
    SELECT epoch_ms((a.turn + 1) * 5000)::DATE, l.tm_id, -1, a.final_detail_amount, NULL
    FROM allocations a JOIN enriched_lines l ON l.id = a.order_detail_id
    WHERE a.pairing = 'window'
)
SELECT dt, tm_id, sum(lines)::BIGINT AS missed_lines,
       coalesce(sum(live), 0)::DECIMAL(28, 2) AS live_amount, coalesce(sum(whole), 0)::DECIMAL(28, 2) AS true_amount,
       (true_amount - live_amount)::DECIMAL(28, 2) AS correction
FROM entries
GROUP BY dt, tm_id
HAVING missed_lines <> 0 OR correction <> 0
