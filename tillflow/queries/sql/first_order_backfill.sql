SELECT id, user_id, create_time, if_first_order FROM flagged_orders
