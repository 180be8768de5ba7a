, top_states AS (
    SELECT state FROM cohort_x WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 3
)
SELECT state, city, count FROM (
    SELECT state, regexp_extract(location, '(?s)^(.*),', 1) AS city, CAST(count(*) AS BIGINT) AS count,
           row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, regexp_extract(location, '(?s)^(.*),', 1)) AS rn
    FROM cohort_x WHERE state IN (SELECT state FROM top_states)
    GROUP BY state, regexp_extract(location, '(?s)^(.*),', 1))
WHERE rn <= 3
