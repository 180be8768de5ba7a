SELECT skill_name, CAST(count(*) AS BIGINT) AS count FROM mentions GROUP BY skill_name
