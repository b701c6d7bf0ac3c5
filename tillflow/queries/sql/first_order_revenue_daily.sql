SELECT dt, if_first_order, count(*) AS orders, coalesce(sum(final_total_amount), 0)::DECIMAL(28, 2) AS amount,
       coalesce(sum(benefit_reduce_amount), 0)::DECIMAL(28, 2) AS benefit
FROM flagged_orders
GROUP BY ALL
