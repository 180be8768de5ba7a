SELECT company_name, platform_name, count FROM (
    SELECT company_name, platform AS platform_name, CAST(count(*) AS BIGINT) AS count,
           row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, platform) AS rn
    FROM cohort_x
    WHERE company_name IN ('Upwork', 'Cox Enterprises', 'Talentify.io', 'Insight Global, Inc.', 'Walmart')
      AND platform IS NOT NULL
    GROUP BY company_name, platform)
WHERE rn <= 2
