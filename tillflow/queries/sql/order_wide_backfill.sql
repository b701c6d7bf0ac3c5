SELECT * FROM rebuilt_wide_lines
