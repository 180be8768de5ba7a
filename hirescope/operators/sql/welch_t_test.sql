, s AS (
    SELECT remote, CAST(round(salary_standardized, 2) AS DOUBLE) AS v FROM cohort_x WHERE salary_standardized IS NOT NULL
),
st AS (
    SELECT avg(v) FILTER (WHERE remote) AS mr, avg(v) FILTER (WHERE NOT remote) AS mo,
           var_samp(v) FILTER (WHERE remote) / count(*) FILTER (WHERE remote) AS a,
           var_samp(v) FILTER (WHERE NOT remote) / count(*) FILTER (WHERE NOT remote) AS b,
           count(*) FILTER (WHERE remote) AS nr, count(*) FILTER (WHERE NOT remote) AS no
    FROM s
)
SELECT mr AS mean_remote, mo AS mean_onsite, (mr - mo) / sqrt(a + b) AS t_stat,
       CAST(round((a + b) * (a + b) / (a * a / (nr - 1) + b * b / (no - 1))) AS BIGINT) AS df
FROM st
