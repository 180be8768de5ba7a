SELECT b.table_name, b.rows_before, a.rows_after
FROM (
    SELECT 'job_postings' AS table_name, CAST(count(*) AS BIGINT) AS rows_before FROM fact
    UNION ALL SELECT 'job', count(*) FROM dim_job
    UNION ALL SELECT 'location', count(*) FROM dim_location
    UNION ALL SELECT 'company', count(*) FROM dim_company
    UNION ALL SELECT 'platform', count(*) FROM dim_platform
    UNION ALL SELECT 'skill', count(*) FROM dim_skill
    UNION ALL SELECT 'posting_skill', count(*) FROM bridge
) b
JOIN (
    SELECT 'job_postings' AS table_name, CAST(count(*) AS BIGINT) AS rows_after FROM fact
        WHERE coalesce(company_id <> (SELECT company_id FROM fact WHERE company_id IS NOT NULL
                                      GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1), true)
    UNION ALL SELECT 'job', count(*) FROM dim_job
    UNION ALL SELECT 'location', count(*) FROM dim_location
    UNION ALL SELECT 'company', count(*) FROM dim_company
        WHERE coalesce(company_id <> (SELECT company_id FROM fact WHERE company_id IS NOT NULL
                                      GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1), true)
    UNION ALL SELECT 'platform', count(*) FROM dim_platform
    UNION ALL SELECT 'skill', count(*) FROM dim_skill
    UNION ALL SELECT 'posting_skill', count(*) FROM bridge
        WHERE posting_id NOT IN (SELECT posting_id FROM fact
                                 WHERE company_id = (SELECT company_id FROM fact WHERE company_id IS NOT NULL
                                                     GROUP BY company_id ORDER BY count(*) DESC, company_id LIMIT 1))
) a USING (table_name)
