, samples AS (
    SELECT 'remote' AS sample, CAST(round(salary_standardized, 2) AS DOUBLE) AS v FROM cohort_x WHERE remote
    UNION ALL SELECT 'onsite', CAST(round(salary_standardized, 2) AS DOUBLE) FROM cohort_x WHERE NOT remote
    UNION ALL SELECT 'company_medians', CAST(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)) AS DOUBLE)
        FROM cohort_x WHERE company_name IS NOT NULL GROUP BY company_name
),
vals AS (SELECT * FROM samples WHERE v IS NOT NULL),
rng AS (SELECT sample, min(v) AS lo, (max(v) - min(v)) / 7 AS w FROM vals GROUP BY sample),
b0 AS (
    SELECT vals.sample, v, lo, w,
           CASE WHEN w = 0 THEN 1 ELSE least(greatest(CAST(floor((v - lo) / w) AS INTEGER) + 1, 1), 7) END AS b
    FROM vals JOIN rng USING (sample)
),
binned AS (
    SELECT sample, CASE WHEN w = 0 THEN 1
                        WHEN b > 1 AND v < lo + (b - 1) * w THEN b - 1
                        WHEN b < 7 AND v >= lo + b * w THEN b + 1
                        ELSE b END AS bin
    FROM b0
),
counts AS (SELECT sample, bin, count(*) AS n FROM binned GROUP BY sample, bin)
SELECT r.sample, CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * r.w AS lower, r.lo + g.bin * r.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM rng r CROSS JOIN (SELECT unnest(range(1, 8)) AS bin) g
LEFT JOIN counts c ON c.sample = r.sample AND c.bin = g.bin
