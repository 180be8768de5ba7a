SELECT range, count, count / sum(count) OVER () AS share FROM (
SELECT CASE
         WHEN salary_standardized BETWEEN 15080 AND 102069 THEN '$15,080 - $102,069'
         WHEN salary_standardized BETWEEN 102070 AND 189058 THEN '$102,070 - $189,058'
         WHEN salary_standardized BETWEEN 189059 AND 276047 THEN '$189,059 - $276,047'
         WHEN salary_standardized BETWEEN 276048 AND 363036 THEN '$276,048 - $363,036'
         WHEN salary_standardized BETWEEN 363037 AND 450025 THEN '$363,037 - $450,025'
         WHEN salary_standardized BETWEEN 450026 AND 537014 THEN '$450,026 - $537,014'
         WHEN salary_standardized BETWEEN 537015 AND 624000 THEN '$537,015 - $624,000'
       END AS range, CAST(count(*) AS BIGINT) AS count
FROM family GROUP BY 1)
