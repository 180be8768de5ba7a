SELECT 'job_postings' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact
UNION ALL SELECT 'job', count(*) FROM dim_job
UNION ALL SELECT 'location', count(*) FROM dim_location
UNION ALL SELECT 'company', count(*) FROM dim_company
UNION ALL SELECT 'platform', count(*) FROM dim_platform
UNION ALL SELECT 'skill', count(*) FROM dim_skill
UNION ALL SELECT 'posting_skill', count(*) FROM bridge
