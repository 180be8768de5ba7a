SELECT year, month, CAST(count(*) AS BIGINT) AS posting_count,
       CAST(count(*) FILTER (WHERE work_from_home) AS BIGINT) AS wfh,
       CAST(count(*) FILTER (WHERE NOT work_from_home) AS BIGINT) AS non_wfh
FROM cohort_x GROUP BY year, month
