SELECT year, month,
       CAST(count(*) FILTER (WHERE platform = 'Upwork') AS BIGINT) AS upwork,
       CAST(count(*) FILTER (WHERE platform = 'LinkedIn') AS BIGINT) AS linkedin,
       CAST(count(*) FILTER (WHERE platform = 'ZipRecruiter') AS BIGINT) AS ziprecruiter,
       CAST(count(*) FILTER (WHERE platform = 'Indeed') AS BIGINT) AS indeed
FROM cohort_x WHERE platform IS NOT NULL GROUP BY year, month
