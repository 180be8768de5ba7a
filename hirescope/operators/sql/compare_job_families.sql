, x AS (
    SELECT c.job_main, c.company_name, c.platform, l.state, c.location, c.skill_required, year(c.date_time) AS y,
           CAST(c.salary_standardized AS DOUBLE) AS salary
    FROM clean c LEFT JOIN dim_location l ON l.location = c.location
    WHERE year(c.date_time) IN (2023, 2024)
),
ranked AS (
    SELECT job_main, kind, value, row_number() OVER (PARTITION BY job_main, kind ORDER BY count(*) DESC, value) AS rank
    FROM (SELECT job_main, 'company' AS kind, company_name AS value FROM x
          UNION ALL SELECT job_main, 'platform', platform FROM x
          UNION ALL SELECT job_main, 'state', state FROM x
          UNION ALL SELECT job_main, 'skill', unnest(skill_required) FROM x)
    WHERE value IS NOT NULL
    GROUP BY job_main, kind, value
),
most_named AS (
    SELECT job_main, list(value ORDER BY rank) FILTER (WHERE kind = 'skill' AND rank <= 5) AS skills,
           max(value) FILTER (WHERE kind = 'company' AND rank = 1) AS top_company,
           max(value) FILTER (WHERE kind = 'platform' AND rank = 1) AS top_platform,
           max(value) FILTER (WHERE kind = 'state' AND rank = 1) AS top_state
    FROM ranked GROUP BY job_main
)
SELECT x.job_main, count(*) AS postings, quantile_cont(salary, 0.5) AS median_salary,
       quantile_cont(salary, 0.5) FILTER (WHERE y = 2024) / nullif(quantile_cont(salary, 0.5) FILTER (WHERE y = 2023), 0) - 1 AS salary_change,
       avg(CASE WHEN location = 'Anywhere' THEN 1.0 ELSE 0.0 END) AS remote_share,
       coalesce(any_value(skills), []) AS top_skills, any_value(top_company) AS top_company,
       any_value(top_platform) AS top_platform, any_value(top_state) AS top_state
FROM x LEFT JOIN most_named USING (job_main)
GROUP BY x.job_main
