SELECT title, salary FROM (
    SELECT title, CAST(round(salary_standardized, 1) AS DOUBLE) AS salary, posting_id FROM cohort_x
    ORDER BY salary DESC NULLS FIRST, title ASC NULLS LAST, posting_id LIMIT 10)
