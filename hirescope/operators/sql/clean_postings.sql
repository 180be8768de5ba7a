SELECT posting_id, title, company_name, location, platform, schedule_type, work_from_home, date_time, salary_standardized, skill_required, job_main, job_level FROM clean
