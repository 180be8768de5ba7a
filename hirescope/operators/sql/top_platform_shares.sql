SELECT platform_name, count, share FROM (
    SELECT platform AS platform_name, CAST(count(*) AS BIGINT) AS count, count(*) / sum(count(*)) OVER () AS share
    FROM cohort_x WHERE platform IS NOT NULL GROUP BY platform)
ORDER BY count DESC, platform_name LIMIT 10
