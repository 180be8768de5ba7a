SELECT CAST(CASE WHEN max(salary_standardized) IS NULL THEN NULL
       ELSE (2 * CAST((max(salary_standardized) - min(salary_standardized)) * 10000 AS HUGEINT) + 70000) // 140000
       END AS BIGINT) AS bin_width
FROM family
