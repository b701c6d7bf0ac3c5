SELECT tm_id AS id, tm_name, seq FROM current_brands
