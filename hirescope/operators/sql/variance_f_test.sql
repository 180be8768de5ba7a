, s AS (
    SELECT remote, CAST(round(salary_standardized, 2) AS DOUBLE) AS v FROM cohort_x WHERE salary_standardized IS NOT NULL
)
SELECT CASE WHEN var_samp(v) FILTER (WHERE NOT remote) <> 0
            THEN var_samp(v) FILTER (WHERE remote) / var_samp(v) FILTER (WHERE NOT remote) END AS f_stat,
       CAST(count(*) FILTER (WHERE remote) - 1 AS BIGINT) AS df1,
       CAST(count(*) FILTER (WHERE NOT remote) - 1 AS BIGINT) AS df2
FROM s
