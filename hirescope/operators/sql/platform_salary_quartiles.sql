SELECT platform_name, min(s) AS min,
       CAST(CAST(quantile_cont(s, 0.25) AS DECIMAL(24,6)) AS DOUBLE) AS q1,
       CAST(CAST(quantile_cont(s, 0.5) AS DECIMAL(24,6)) AS DOUBLE) AS median,
       CAST(CAST(quantile_cont(s, 0.75) AS DECIMAL(24,6)) AS DOUBLE) AS q3,
       max(s) AS max,
       CAST(CAST(quantile_cont(s, 0.75) AS DECIMAL(24,6)) AS DOUBLE) - CAST(CAST(quantile_cont(s, 0.25) AS DECIMAL(24,6)) AS DOUBLE) AS iqr
FROM (SELECT platform AS platform_name, CAST(salary_standardized AS DOUBLE) AS s FROM cohort_x
      WHERE platform IN ('Upwork', 'LinkedIn', 'ZipRecruiter', 'Indeed', 'Snagajob', 'BeBee', 'Built In', 'aijobs.net', 'The Elite Job', 'Ladders') AND salary_standardized IS NOT NULL)
GROUP BY platform_name
