SELECT company_name, platform_name, count, count / sum(count) OVER (PARTITION BY company_name) AS share FROM (
    SELECT company_name, platform AS platform_name, CAST(count(*) AS BIGINT) AS count
    FROM cohort_x WHERE company_name IS NOT NULL AND platform IS NOT NULL GROUP BY company_name, platform)
