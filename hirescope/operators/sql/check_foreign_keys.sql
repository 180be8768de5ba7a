SELECT 'fact_job' AS constraint_name,
       CAST(count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM dim_job)) AS BIGINT) AS orphan_count FROM fact
UNION ALL SELECT 'fact_company', count(*) FILTER (WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM dim_company)) FROM fact
UNION ALL SELECT 'fact_location', count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location)) FROM fact
UNION ALL SELECT 'fact_platform', count(*) FILTER (WHERE platform_id IS NOT NULL AND platform_id NOT IN (SELECT platform_id FROM dim_platform)) FROM fact
UNION ALL SELECT 'bridge_skill', count(*) FILTER (WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT skill_id FROM dim_skill)) FROM bridge
UNION ALL SELECT 'bridge_posting', count(*) FILTER (WHERE posting_id IS NOT NULL AND posting_id NOT IN (SELECT posting_id FROM fact)) FROM bridge
