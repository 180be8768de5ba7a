, x AS (
    SELECT c.job_main, c.job_level, l.state, CAST(year(c.date_time) AS INTEGER) AS year, c.company_name, c.location,
           CAST(c.salary_standardized AS DOUBLE) AS salary
    FROM clean c LEFT JOIN dim_location l ON l.location = c.location
)
SELECT array_to_string(list_filter([CASE WHEN grouping(job_main) = 0 THEN 'job_main' END, CASE WHEN grouping(job_level) = 0 THEN 'job_level' END,
                                    CASE WHEN grouping(state) = 0 THEN 'state' END, CASE WHEN grouping(year) = 0 THEN 'year' END],
                                   lambda n: n IS NOT NULL), ',') AS grouped_by,
       job_main, job_level, state, year, count(*) AS postings, count(DISTINCT company_name) AS companies,
       avg(CASE WHEN location = 'Anywhere' THEN 1.0 ELSE 0.0 END) AS remote_share,
       quantile_cont(salary, 0.5) AS median_salary
FROM x
GROUP BY CUBE (job_main, job_level, state, year)
