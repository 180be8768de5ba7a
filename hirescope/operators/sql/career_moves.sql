, x AS (SELECT posting_id, job_main, CAST(salary_standardized AS DOUBLE) AS salary, list_distinct(coalesce(skill_required, [])) AS skills
        FROM clean WHERE year(date_time) IN (2023, 2024)),
families AS (SELECT job_main, count(*) AS total, quantile_cont(salary, 0.5) AS median FROM x GROUP BY job_main),
counts AS (SELECT job_main, skill, count(*) AS n FROM (SELECT job_main, unnest(skills) AS skill FROM x) GROUP BY job_main, skill),
pairs AS (
    SELECT a.job_main AS from_family, b.job_main AS to_family, a.total AS ta, b.total AS tb,
           CASE WHEN a.median <> 0 THEN b.median / a.median - 1 END AS pay_change
    FROM families a JOIN families b ON a.job_main <> b.job_main
),
demands AS (
    SELECT p.*, s.skill, coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
    FROM pairs p CROSS JOIN (SELECT DISTINCT skill FROM counts) s
    LEFT JOIN counts a ON a.job_main = from_family AND a.skill = s.skill
    LEFT JOIN counts b ON b.job_main = to_family AND b.skill = s.skill
),
learn AS (
    SELECT from_family, to_family, list(skill ORDER BY more DESC, skill)[1:5] AS skills
    FROM (SELECT *, nb * ta - na * tb AS more FROM demands) WHERE more > 0 GROUP BY from_family, to_family
)
SELECT p.from_family, p.to_family, o.skill_overlap, coalesce(l.skills, []) AS skills_to_learn, p.pay_change
FROM pairs p
LEFT JOIN (SELECT from_family, to_family, CASE WHEN sum(na + nb) > 0 THEN sum(least(na / ta, nb / tb)) / sum(greatest(na / ta, nb / tb)) END AS skill_overlap
           FROM demands GROUP BY from_family, to_family) o USING (from_family, to_family)
LEFT JOIN learn l USING (from_family, to_family)
