SELECT skill_name, CAST(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)) AS DOUBLE) AS median_sal FROM mentions
GROUP BY skill_name ORDER BY median_sal DESC NULLS FIRST, skill_name LIMIT 10
