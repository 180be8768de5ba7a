, shown AS (
    SELECT posting_id, trim(CASE WHEN trim(salary) <> '' THEN salary ELSE salary_pay || ' ' || salary_rate END, ' ') AS t,
           CASE WHEN regexp_full_match(trim(salary_standardized), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(trim(salary_standardized) AS DECIMAL(18,4)) END AS given_salary
    FROM raw_postings WHERE salary IS NOT NULL
),
parts AS (
    SELECT *, regexp_full_match(t, '(?i)\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?k?([-–]\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?k?)? (a year|an hour)') AS ok,
           string_split_regex(regexp_replace(lower(t), ' (a year|an hour)$', ''), '[-–]') AS amounts
    FROM shown
),
valued AS (
    SELECT posting_id, given_salary,
           CASE WHEN ok THEN CAST(round(list_sum(list_transform(amounts, lambda a:
                    CAST(replace(replace(replace(a, '$', ''), ',', ''), 'k', '') AS DECIMAL(18,6)) * CASE WHEN a LIKE '%k' THEN 1000 ELSE 1 END))
                * CASE WHEN lower(t) LIKE '%an hour' THEN 2080 ELSE 1 END * CASE WHEN len(amounts) = 2 THEN 0.5 ELSE 1.0 END, 4) AS DECIMAL(18,4)) END AS shown_salary
    FROM parts
)
SELECT posting_id, shown_salary, given_salary, coalesce(given_salary, shown_salary) AS salary,
       CASE WHEN shown_salary IS NULL AND given_salary IS NULL THEN 'missing'
            WHEN shown_salary IS NULL THEN 'unchecked' WHEN given_salary IS NULL THEN 'recovered'
            WHEN abs(shown_salary - given_salary) <= 1 THEN 'agrees' ELSE 'conflict' END AS status
FROM valued
