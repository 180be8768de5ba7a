-- Shared CTEs over raw_postings: parsed columns, clean postings, cohort and star tables.
raw_x AS (
    SELECT *,
        coalesce(CASE
            WHEN contains(lower(title), 'architect') OR contains(lower(title), 'warehouse') THEN 'Data Architect'
            WHEN contains(lower(title), 'quality') THEN 'Data Quality Assurance Analyst'
            WHEN contains(lower(title), 'visualization analyst') OR contains(lower(title), 'data viz') OR contains(lower(title), 'visualization specialist') THEN 'Data Visualization Analyst'
            WHEN contains(lower(title), 'analytics manager') THEN 'Data Analytics Manager'
            WHEN contains(lower(title), 'business analyst') OR contains(lower(title), 'ba') OR contains(lower(title), 'business analysis') THEN 'Business Analyst'
            WHEN contains(lower(title), 'scientist') OR contains(lower(title), 'science') THEN 'Data Scientist'
            WHEN contains(lower(title), 'engineer') THEN 'Data Engineer'
            WHEN contains(lower(title), 'machine learning') OR contains(lower(title), 'ml') THEN 'Machine Learning Engineer'
            WHEN contains(lower(title), 'tableau') OR contains(lower(title), 'looker') OR contains(lower(title), 'intelligence') OR contains(lower(title), 'bi') THEN 'Business Intelligence Analyst'
            WHEN contains(lower(title), 'systems analyst') OR contains(lower(title), 'systems analytics') THEN 'Business Systems Analyst'
            WHEN contains(lower(title), 'finance') OR contains(lower(title), 'financial') OR contains(lower(title), 'quant') OR contains(lower(title), 'stock') THEN 'Financial Data Analyst'
            WHEN contains(lower(title), 'consult') THEN 'Analytics Consultant'
            WHEN contains(lower(title), 'programmer') OR contains(lower(title), 'coder') THEN 'Software Engineer'
            ELSE 'Data Analyst' END, 'Data Analyst') AS job_main,
        CASE
            WHEN contains(lower(title), 'intern') OR contains(lower(title), 'co-op') OR contains(lower(title), 'coop') THEN 'Intern'
            WHEN contains(lower(title), 'sr') OR contains(lower(title), 'senior') THEN 'Senior'
            WHEN contains(lower(title), 'entry level') OR contains(lower(title), 'entry-level') THEN 'Entry-Level'
            WHEN contains(lower(title), 'junior') THEN 'Junior'
            WHEN contains(lower(title), 'associate') THEN 'Associate'
            WHEN contains(lower(title), 'lead') THEN 'Lead'
            WHEN contains(lower(title), 'principal') THEN 'Principal'
            WHEN contains(lower(title), 'manager') THEN 'Manager'
            WHEN contains(lower(title), 'director') THEN 'Director'
            WHEN contains(lower(title), 'vice president') OR contains(lower(title), 'vp') THEN 'Vice President'
            WHEN title = ' I ' THEN 'I'
            WHEN title = ' II ' THEN 'II'
            WHEN title = ' III ' THEN 'III'
        END AS job_level,
        regexp_replace(via, '(?s)via (.+)', '\1') AS platform,
        CASE WHEN regexp_full_match(description_tokens,
                  '\[((''[^'']*''|"[^"]*")( *, *(''[^'']*''|"[^"]*"))*)?\]')
             THEN list_transform(regexp_extract_all(description_tokens, '''[^'']*''|"[^"]*"'),
                                 lambda e: substr(e, 2, length(e) - 2))
        END AS skill_required
    FROM raw_postings
),
typed AS (
    SELECT posting_id, title, company_name,
        coalesce(location, 'Anywhere') AS location,
        platform, schedule_type,
        work_from_home AS wfh_text,
        CASE WHEN work_from_home IS NULL THEN false
             WHEN lower(trim(work_from_home)) = 'true' THEN true
             WHEN lower(trim(work_from_home)) = 'false' THEN false END AS work_from_home,
        CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN try_cast(date_time AS TIMESTAMP) END AS date_time,
        salary_standardized AS salary_text,
        CASE WHEN regexp_full_match(trim(salary_standardized), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN try_cast(trim(salary_standardized) AS DECIMAL(18,4)) END AS salary_standardized,
        skill_required, job_main, job_level
    FROM raw_x
    WHERE salary IS NOT NULL
),
clean AS (
    SELECT posting_id, title, company_name, location, platform, schedule_type, work_from_home,
           date_time, salary_standardized, skill_required, job_main, job_level
    FROM typed
    WHERE (wfh_text IS NULL OR work_from_home IS NOT NULL)
      AND date_time IS NOT NULL
      AND (salary_text IS NULL OR salary_standardized IS NOT NULL)
),
cohort AS (
    SELECT * FROM clean
    WHERE job_main = 'Data Analyst' AND year(date_time) IN (2023, 2024)
),
family AS (
    SELECT * FROM clean WHERE job_main = 'Data Analyst'
),
cohort_x AS (
    SELECT *,
        CASE WHEN regexp_matches(location, '(?s),[ ]*..$') THEN
            CASE right(location, 2)
            WHEN 'AR' THEN 'Arkansas'
            WHEN 'CA' THEN 'California'
            WHEN 'CO' THEN 'Colorado'
            WHEN 'KS' THEN 'Kansas'
            WHEN 'MO' THEN 'Missouri'
            WHEN 'NE' THEN 'Nebraska'
            WHEN 'NJ' THEN 'New Jersey'
            WHEN 'NM' THEN 'New Mexico'
            WHEN 'OK' THEN 'Oklahoma'
            WHEN 'TX' THEN 'Texas'
            WHEN 'UT' THEN 'Utah'
            WHEN 'VA' THEN 'Virginia'
            WHEN 'WV' THEN 'West Virginia'
            WHEN 'WY' THEN 'Wyoming'
            END
        END AS state,
        location = 'Anywhere' AS remote,
        CAST(year(date_time) AS INTEGER) AS year,
        CAST(month(date_time) AS INTEGER) AS month
    FROM cohort
),
mentions AS (
    SELECT posting_id, salary_standardized, job_level, year, month, unnest(skill_required) AS skill_name
    FROM cohort_x
),
dim_job AS (
    SELECT CAST(row_number() OVER (ORDER BY job_main) AS BIGINT) AS job_id, job_main AS job_title
    FROM (SELECT DISTINCT job_main FROM clean)
),
dim_location AS (
    SELECT CAST(row_number() OVER (ORDER BY location) AS BIGINT) AS location_id, location,
        CASE WHEN regexp_matches(location, '(?s),[ ]*..$') THEN
            CASE right(location, 2)
            WHEN 'AR' THEN 'Arkansas'
            WHEN 'CA' THEN 'California'
            WHEN 'CO' THEN 'Colorado'
            WHEN 'KS' THEN 'Kansas'
            WHEN 'MO' THEN 'Missouri'
            WHEN 'NE' THEN 'Nebraska'
            WHEN 'NJ' THEN 'New Jersey'
            WHEN 'NM' THEN 'New Mexico'
            WHEN 'OK' THEN 'Oklahoma'
            WHEN 'TX' THEN 'Texas'
            WHEN 'UT' THEN 'Utah'
            WHEN 'VA' THEN 'Virginia'
            WHEN 'WV' THEN 'West Virginia'
            WHEN 'WY' THEN 'Wyoming'
            END
        END AS state
    FROM (SELECT DISTINCT location FROM clean)
),
dim_company AS (
    SELECT CAST(row_number() OVER (ORDER BY company_name NULLS LAST) AS BIGINT) AS company_id, company_name
    FROM (SELECT DISTINCT company_name FROM clean)
),
dim_platform AS (
    SELECT CAST(row_number() OVER (ORDER BY platform NULLS LAST) AS INTEGER) AS platform_id,
           platform AS platform_name
    FROM (SELECT DISTINCT platform FROM clean)
),
dim_skill AS (
    SELECT CAST(row_number() OVER (ORDER BY skill_name) AS INTEGER) AS skill_id, skill_name
    FROM (SELECT DISTINCT unnest(skill_required) AS skill_name FROM clean)
),
bridge AS (
    SELECT m.posting_id, s.skill_id
    FROM (SELECT posting_id, unnest(skill_required) AS skill_name FROM clean) m
    JOIN dim_skill s USING (skill_name)
),
fact AS (
    SELECT c.posting_id, c.title, c.schedule_type, c.work_from_home, c.date_time, c.salary_standardized,
           c.job_level, j.job_id, co.company_id, l.location_id, p.platform_id
    FROM clean c
    LEFT JOIN dim_job j ON c.job_main = j.job_title
    LEFT JOIN dim_company co ON c.company_name = co.company_name
    LEFT JOIN dim_location l ON c.location = l.location
    LEFT JOIN dim_platform p ON c.platform = p.platform_name
),
