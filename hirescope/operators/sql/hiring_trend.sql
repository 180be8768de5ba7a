SELECT year, month, CAST(count(*) AS BIGINT) AS posting_count,
       CAST(round_even(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)), 0) AS DOUBLE) AS median_sal
FROM cohort_x GROUP BY year, month
