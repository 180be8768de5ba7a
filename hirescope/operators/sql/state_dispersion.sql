, vals AS (
    SELECT 'count' AS metric, CAST(count(*) AS DOUBLE) AS v FROM cohort_x WHERE state IS NOT NULL GROUP BY state
    UNION ALL
    SELECT 'median_sal', CAST(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)) AS DOUBLE) FROM cohort_x WHERE state IS NOT NULL GROUP BY state
),
names AS (SELECT unnest(['count', 'median_sal']) AS metric),
st AS (SELECT metric, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS stddev
       FROM vals WHERE v IS NOT NULL GROUP BY metric)
SELECT names.metric, mean, median, stddev FROM names LEFT JOIN st USING (metric)
