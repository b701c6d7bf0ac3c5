SELECT order_detail_id, order_id, gross, closes, final_detail_amount FROM shares
