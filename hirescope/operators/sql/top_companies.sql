SELECT company_name, CAST(count(*) AS BIGINT) AS count FROM cohort_x
WHERE company_name IS NOT NULL GROUP BY company_name ORDER BY count DESC, company_name LIMIT 10
