SELECT CASE WHEN count(*) < 2 OR var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL
       ELSE CAST(round(CAST(corr(x, y) AS DECIMAL(24,6)), 3) AS DOUBLE) END AS correlation
FROM (SELECT CAST(max(salary_standardized) AS DOUBLE) AS x, CAST(count(*) AS DOUBLE) AS y
      FROM mentions GROUP BY posting_id HAVING max(salary_standardized) IS NOT NULL)
