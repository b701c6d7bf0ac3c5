WITH buyers AS (
    SELECT user_id, '1' AS has_ordered, max(id) FILTER (if_first_order = '1') AS first_order_id
    FROM flagged_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, coalesce(has_ordered, if_consumed) AS if_consumed, first_order_id
FROM buyers FULL JOIN user_state USING (user_id)
