SELECT o.*,
       o.user_id IS NOT NULL AND s.if_consumed IS DISTINCT FROM '1' AS is_new_buyer,
       CASE WHEN is_new_buyer AND row_number() OVER (PARTITION BY o.user_id ORDER BY create_time, id) = 1 THEN '1'
            WHEN o.user_id IS NOT NULL THEN '0' END AS if_first_order,
       CASE WHEN is_new_buyer AND row_number() OVER (PARTITION BY o.user_id ORDER BY slot, create_time, id) = 1 THEN '1'
            WHEN o.user_id IS NOT NULL THEN '0' END AS live_flag
FROM placed_orders o LEFT JOIN user_state s ON s.user_id = o.user_id
