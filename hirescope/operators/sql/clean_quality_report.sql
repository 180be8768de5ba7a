, flags AS (
    SELECT t.posting_id, t.wfh_text, t.salary_text, t.skill_required, t.work_from_home, t.date_time, t.salary_standardized,
        (t.wfh_text IS NOT NULL AND t.work_from_home IS NULL) AS bad_wfh,
        (t.date_time IS NULL) AS bad_ts,
        (t.salary_text IS NOT NULL AND t.salary_standardized IS NULL) AS bad_sal,
        r.location AS raw_location
    FROM typed t JOIN raw_postings r USING (posting_id)
),
kept AS (SELECT * FROM flags WHERE NOT bad_wfh AND NOT bad_ts AND NOT bad_sal)
SELECT 'missing_salary' AS reason, CAST((SELECT count(*) FROM raw_postings WHERE salary IS NULL) AS BIGINT) AS rows
UNION ALL SELECT 'bad_work_from_home', (SELECT count(*) FROM flags WHERE bad_wfh)
UNION ALL SELECT 'bad_date_time', (SELECT count(*) FROM flags WHERE bad_ts)
UNION ALL SELECT 'bad_salary_standardized', (SELECT count(*) FROM flags WHERE bad_sal)
UNION ALL SELECT 'null_location_filled', (SELECT count(*) FROM kept WHERE raw_location IS NULL)
UNION ALL SELECT 'null_wfh_filled', (SELECT count(*) FROM kept WHERE wfh_text IS NULL)
UNION ALL SELECT 'bad_skill_list', (SELECT count(*) FROM kept WHERE skill_required IS NULL)
UNION ALL SELECT 'null_salary_standardized', (SELECT count(*) FROM kept WHERE salary_text IS NULL)
