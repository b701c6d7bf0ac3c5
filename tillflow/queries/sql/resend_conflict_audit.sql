SELECT booked.dt,
       count(*) AS orders,
       count(*) FILTER (latest.seq <> booked.seq) AS resent,
       count(*) FILTER (latest.order_status IS DISTINCT FROM booked.order_status) AS status_changed,
       count(*) FILTER (latest.final_total_amount IS DISTINCT FROM booked.final_total_amount) AS amount_changed,
       sum(coalesce(latest.final_total_amount, 0)::DECIMAL(28, 2) - coalesce(booked.final_total_amount, 0))
           ::DECIMAL(28, 2) AS amount_drift
FROM placed_orders booked
JOIN (
    SELECT * FROM order_info WHERE create_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
) latest ON latest.id = booked.id
GROUP BY booked.dt
