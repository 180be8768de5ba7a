SELECT skill_count, CAST(round(avg(salary)) AS BIGINT) AS avg_salary FROM (
    SELECT posting_id, count(*) AS skill_count, max(salary_standardized) AS salary FROM mentions GROUP BY posting_id)
GROUP BY skill_count
