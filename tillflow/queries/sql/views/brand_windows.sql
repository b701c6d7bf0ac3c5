SELECT epoch_ms((a.turn + 1) * 5000)::DATE AS stat_date, timezone('UTC', epoch_ms((a.turn + 1) * 5000)) AS stat_time,
       l.tm_id, l.tm_name, coalesce(sum(a.final_detail_amount), 0)::DECIMAL(28, 2) AS amount
FROM allocations a JOIN enriched_lines l ON l.id = a.order_detail_id
WHERE a.pairing = 'window'
GROUP BY ALL
