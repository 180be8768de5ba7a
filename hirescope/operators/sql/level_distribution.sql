SELECT job_level, CAST(count(*) AS BIGINT) AS count FROM cohort_x
WHERE job_level IS NOT NULL GROUP BY job_level
