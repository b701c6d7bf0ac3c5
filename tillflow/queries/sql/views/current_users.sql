SELECT * FROM labelled_user_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
