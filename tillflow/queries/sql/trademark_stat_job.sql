SELECT * FROM brand_windows
