SELECT posting_id, work_from_home, date_time, salary_standardized,
    concat_ws(',',
        CASE WHEN wfh_text IS NOT NULL AND work_from_home IS NULL THEN 'work_from_home' END,
        CASE WHEN date_time IS NULL THEN 'date_time' END,
        CASE WHEN salary_text IS NOT NULL AND salary_standardized IS NULL THEN 'salary_standardized' END)
        AS failing_columns
FROM (
    SELECT posting_id,
        work_from_home AS wfh_text,
        CASE WHEN work_from_home IS NULL THEN false
             WHEN lower(trim(work_from_home)) = 'true' THEN true
             WHEN lower(trim(work_from_home)) = 'false' THEN false END AS work_from_home,
        CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN try_cast(date_time AS TIMESTAMP) END AS date_time,
        salary_standardized AS salary_text,
        CASE WHEN regexp_full_match(trim(salary_standardized), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(trim(salary_standardized) AS DECIMAL(18,4)) END AS salary_standardized
    FROM raw_postings
)
