, pts AS (
    SELECT CAST(skill_count AS DOUBLE) AS x, CAST(round(avg(salary)) AS DOUBLE) AS y FROM (
        SELECT posting_id, count(*) AS skill_count, max(salary_standardized) AS salary FROM mentions GROUP BY posting_id)
    GROUP BY skill_count
)
SELECT CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM pts WHERE y IS NOT NULL
