, s AS (
    SELECT state, CAST(count(*) AS BIGINT) AS count, CAST(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)) AS DOUBLE) AS median_sal
    FROM cohort_x WHERE state IS NOT NULL GROUP BY state
)
SELECT state, count, median_sal,
       (SELECT CASE WHEN count(*) >= 2 AND var_samp(CAST(count AS DOUBLE)) > 0 AND var_samp(median_sal) > 0
                    THEN corr(CAST(count AS DOUBLE), median_sal) END FROM s WHERE median_sal IS NOT NULL) AS correlation
FROM s
