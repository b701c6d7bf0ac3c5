SELECT id, user_level, birthday, gender, seq FROM current_users WHERE change_type IS DISTINCT FROM 'delete'
