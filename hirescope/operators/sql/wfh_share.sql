, t AS (
    SELECT year, month, count(*) FILTER (WHERE work_from_home) AS wfh, count(*) FILTER (WHERE NOT work_from_home) AS non_wfh
    FROM cohort_x GROUP BY year, month
)
SELECT year, month, wfh / (wfh + non_wfh) AS share,
       avg(wfh / (wfh + non_wfh)) OVER (PARTITION BY year) AS year_mean_share,
       sum(wfh) OVER (PARTITION BY year) / sum(wfh + non_wfh) OVER (PARTITION BY year) AS year_pooled_share
FROM t
