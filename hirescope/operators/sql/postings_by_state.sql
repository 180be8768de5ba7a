SELECT state, CAST(count(*) AS BIGINT) AS count FROM cohort_x WHERE state IS NOT NULL GROUP BY state
