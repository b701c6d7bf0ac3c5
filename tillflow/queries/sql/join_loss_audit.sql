WITH judged AS (
    SELECT l.arrival_dt AS dt, l.gross, o.id IS NULL AS orphan, abs(o.slot - l.slot) > 2 AS beyond_window,
           abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) > 600000000 AS beyond_buffer
    FROM order_lines l LEFT JOIN placed_orders o ON o.id = l.order_id
)
SELECT dt, count(*) AS lines, count(*) FILTER (orphan) AS orphans,
       count(*) FILTER (beyond_window) AS window_lost, count(*) FILTER (beyond_buffer) AS buffer_lost,
       coalesce(sum(gross) FILTER (beyond_window), 0)::DECIMAL(28, 2) AS window_lost_gross,
       coalesce(sum(gross) FILTER (beyond_buffer), 0)::DECIMAL(28, 2) AS buffer_lost_gross
FROM judged
GROUP BY dt
