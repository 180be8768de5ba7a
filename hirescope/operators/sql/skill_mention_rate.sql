SELECT skill_name, count, count / (SELECT count(*) FROM clean) AS rate_all,
       count / (SELECT count(*) FROM cohort) AS rate_cohort FROM (
    SELECT skill_name, CAST(count(*) AS BIGINT) AS count FROM mentions
    GROUP BY skill_name ORDER BY count DESC, skill_name LIMIT 10)
