SELECT skill_name, CAST(count(*) AS BIGINT) AS count FROM mentions
WHERE job_level IN ('Intern', 'Entry-Level', 'Associate', 'Junior')
GROUP BY skill_name ORDER BY count DESC, skill_name LIMIT 10
