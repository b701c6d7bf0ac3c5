SELECT timezone('UTC', epoch_ms((slot - back) * 5000)) AS window_start,
       timezone('UTC', epoch_ms((slot - back + 3) * 5000)) AS window_end,
       count(*) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(final_total_amount), 0)::DECIMAL(28, 2) AS amount
FROM placed_orders, range(3) AS steps(back)
GROUP BY ALL
