SELECT posting_id, title, company_name, location, platform, schedule_type, work_from_home, date_time, salary_standardized, skill_required, job_main, job_level FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM takedowns t WHERE t.posting_id = c.posting_id)
  AND NOT EXISTS (SELECT 1 FROM takedowns t WHERE t.company_name = c.company_name)
