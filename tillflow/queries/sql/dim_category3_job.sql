SELECT id, name, category2_id, seq FROM current_categories
