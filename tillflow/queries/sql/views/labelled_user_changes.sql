SELECT *,
       CASE WHEN DATE '2024-01-31' - birthday < 20 * 365 THEN '20岁及以下'
            WHEN DATE '2024-01-31' - birthday >= 31 * 365 THEN '30岁以上'
            WHEN birthday IS NOT NULL THEN '21岁到30岁' END AS age_group,
       CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
FROM user_info
WHERE id IS NOT NULL
