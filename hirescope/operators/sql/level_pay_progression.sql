, med AS (
    SELECT job_level,
       CAST(round_even(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)), 0) AS DOUBLE) AS median_sal,
       CASE job_level
        WHEN 'Intern' THEN 0
        WHEN 'Entry-Level' THEN 1
        WHEN 'Junior' THEN 2
        WHEN 'Associate' THEN 3
        WHEN 'Senior' THEN 4
        WHEN 'Lead' THEN 5
        WHEN 'Manager' THEN 6
        WHEN 'Principal' THEN 7
        WHEN 'Director' THEN 8
        WHEN 'Vice President' THEN 9
       END AS r
    FROM cohort_x WHERE job_level IS NOT NULL GROUP BY job_level
)
SELECT job_level, median_sal,
       CASE WHEN lag(median_sal) OVER (ORDER BY r) <> 0
            THEN 100.0 * (median_sal - lag(median_sal) OVER (ORDER BY r)) / lag(median_sal) OVER (ORDER BY r) END AS pct_change
FROM med WHERE r IS NOT NULL
