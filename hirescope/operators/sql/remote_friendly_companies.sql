SELECT company_name, CAST(count(*) FILTER (WHERE remote) AS BIGINT) AS remote_job,
       CAST(count(*) FILTER (WHERE NOT remote) AS BIGINT) AS onsite_job
FROM cohort_x WHERE company_name IS NOT NULL GROUP BY company_name ORDER BY remote_job DESC, company_name LIMIT 10
