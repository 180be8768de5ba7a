SELECT year, month,
       CAST(count(*) FILTER (WHERE skill_name = 'sql') AS BIGINT) AS sql,
       CAST(count(*) FILTER (WHERE skill_name = 'excel') AS BIGINT) AS excel,
       CAST(count(*) FILTER (WHERE skill_name = 'tableau') AS BIGINT) AS tableau,
       CAST(count(*) FILTER (WHERE skill_name = 'power_bi') AS BIGINT) AS power_bi,
       CAST(count(*) FILTER (WHERE skill_name = 'python') AS BIGINT) AS python
FROM mentions GROUP BY year, month
