SELECT *
FROM base_trademark
WHERE tm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY seq DESC) = 1
