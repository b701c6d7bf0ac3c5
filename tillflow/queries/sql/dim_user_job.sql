SELECT id, user_level, birthday, gender, age_group, gender_name, seq FROM current_users
