WITH messages AS (
    SELECT 'ODS_ORDER_INFO' AS topic, seq, timezone('UTC', arrived_at)::DATE AS dt FROM order_info
    UNION ALL
    SELECT 'ODS_ORDER_DETAIL', seq, timezone('UTC', arrived_at)::DATE FROM order_detail
), saved AS (
    SELECT topic, max(seq) AS reached FROM messages WHERE dt < DATE '2024-01-15' GROUP BY topic
)
SELECT topic, dt, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
FROM messages LEFT JOIN saved USING (topic)
WHERE reached IS NULL OR seq > reached
GROUP BY topic, dt
