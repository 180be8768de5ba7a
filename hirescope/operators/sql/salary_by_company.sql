SELECT company_name, CAST(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)) AS DOUBLE) AS median_sal FROM cohort_x
WHERE company_name IS NOT NULL GROUP BY company_name
