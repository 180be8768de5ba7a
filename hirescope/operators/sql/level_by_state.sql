SELECT state, job_level, CAST(count(*) AS BIGINT) AS count FROM cohort_x
WHERE state IS NOT NULL AND job_level IS NOT NULL GROUP BY state, job_level
