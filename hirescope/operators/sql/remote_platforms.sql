SELECT platform AS platform_name, CAST(count(*) FILTER (WHERE remote) AS BIGINT) AS remote,
       CAST(count(*) FILTER (WHERE NOT remote) AS BIGINT) AS onsite
FROM cohort_x WHERE platform IS NOT NULL GROUP BY platform ORDER BY remote DESC, onsite DESC, platform_name LIMIT 10
