, long AS (
    SELECT unnest(['posting_id', 'index', 'title', 'company_name', 'location', 'via', 'description', 'extensions', 'job_id', 'thumbnail', 'posted_at', 'schedule_type', 'work_from_home', 'salary', 'search_term', 'date_time', 'search_location', 'commute_time', 'salary_pay', 'salary_rate', 'salary_avg', 'salary_min', 'salary_max', 'salary_hourly', 'salary_yearly', 'salary_standardized', 'description_tokens']) AS column_name,
           unnest(["posting_id", "index", "title", "company_name", "location", "via", "description", "extensions", "job_id", "thumbnail", "posted_at", "schedule_type", "work_from_home", "salary", "search_term", "date_time", "search_location", "commute_time", "salary_pay", "salary_rate", "salary_avg", "salary_min", "salary_max", "salary_hourly", "salary_yearly", "salary_standardized", "description_tokens"]) AS value
    FROM raw_postings
),
counts AS (
    SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value
),
ranked AS (
    SELECT column_name, value, n,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn
    FROM counts WHERE value IS NOT NULL
)
SELECT c.column_name,
       CAST(coalesce(sum(c.n) FILTER (WHERE c.value IS NULL), 0) AS BIGINT) AS null_count,
       any_value(r.value) AS mode,
       CAST(coalesce(any_value(r.n), 0) AS BIGINT) AS mode_count
FROM counts c LEFT JOIN ranked r ON r.column_name = c.column_name AND r.rn = 1
GROUP BY c.column_name
