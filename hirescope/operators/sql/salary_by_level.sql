SELECT job_level,
       CAST(round_even(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)), 0) AS DOUBLE) AS median_sal
FROM cohort_x WHERE job_level IS NOT NULL GROUP BY job_level
