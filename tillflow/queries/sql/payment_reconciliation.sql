WITH booked AS (
    SELECT id AS order_id, seq, final_total_amount AS due, expire_time FROM order_inserts WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), payments AS (
    SELECT TRY_CAST(regexp_extract(data ->> 'order_id', '^-?[0-9]+(\.0*)?$') AS BIGINT) AS order_id,
           TRY_CAST(floor(TRY_CAST(data ->> 'price' AS DECIMAL(30, 10)) * 100 + 0.5) * 0.01 AS DECIMAL(18, 2)) AS price,
           min(arrived_at) AS first_at
    FROM envelopes
    WHERE table_name = 'payment_info' AND change_type = 'insert'
    GROUP BY ALL
), received AS (
    SELECT order_id, sum(price) AS amount, max(first_at) AS paid_at
    FROM payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
       CASE WHEN seq IS NULL THEN 'no_order' WHEN paid_at IS NULL THEN 'unpaid'
            WHEN due IS DISTINCT FROM coalesce(amount, 0) THEN 'mismatch'
            WHEN paid_at > expire_time THEN 'late' ELSE 'paid' END AS status,
       due, coalesce(amount, 0)::DECIMAL(28, 2) AS paid, paid_at
FROM booked FULL JOIN received USING (order_id)
