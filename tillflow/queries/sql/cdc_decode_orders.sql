SELECT * FROM order_inserts
