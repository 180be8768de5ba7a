, samples AS (
    SELECT 'remote' AS sample, CAST(round(salary_standardized, 2) AS DOUBLE) AS v FROM cohort_x WHERE remote
    UNION ALL SELECT 'onsite', CAST(round(salary_standardized, 2) AS DOUBLE) FROM cohort_x WHERE NOT remote
    UNION ALL SELECT 'company_medians', CAST(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)) AS DOUBLE)
        FROM cohort_x WHERE company_name IS NOT NULL GROUP BY company_name
),
names AS (SELECT unnest(['remote', 'onsite', 'company_medians']) AS sample),
st AS (
    SELECT sample, count(*) AS n, avg(v) AS mean, var_samp(v) AS variance, var_pop(v) AS vp,
           skewness(v) AS sk, kurtosis(v) AS ku
    FROM samples WHERE v IS NOT NULL GROUP BY sample
)
SELECT names.sample, CAST(coalesce(n, 0) AS BIGINT) AS n, mean,
       CASE WHEN n >= 2 THEN variance END AS variance,
       CASE WHEN n >= 3 AND vp > 0 THEN sk END AS skewness,
       CASE WHEN n >= 4 AND vp > 0 THEN ku END AS kurtosis
FROM names LEFT JOIN st USING (sample)
