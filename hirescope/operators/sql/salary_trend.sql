SELECT year, month,
       CAST(round(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)), 2) AS DOUBLE) AS median_sal
FROM cohort_x GROUP BY year, month
