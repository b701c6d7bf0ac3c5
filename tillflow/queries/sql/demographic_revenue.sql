SELECT o.dt, u.age_group AS user_age_group, u.gender_name AS user_gender, count(*) AS orders,
       count(DISTINCT o.user_id) AS buyers, coalesce(sum(o.final_total_amount), 0)::DECIMAL(28, 2) AS amount
FROM placed_orders o LEFT JOIN current_users u ON u.id = o.user_id
GROUP BY ALL
