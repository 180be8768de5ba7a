, t AS (
    SELECT year, month, CAST(count(*) AS DOUBLE) AS posting_count,
       CAST(round_even(CAST(quantile_cont(CAST(salary_standardized AS DOUBLE), 0.5) AS DECIMAL(24,6)), 0) AS DOUBLE) AS median_sal
    FROM cohort_x GROUP BY year, month
),
long AS (
    SELECT 'posting_count' AS series, year, month, posting_count AS value FROM t
    UNION ALL SELECT 'median_sal', year, month, median_sal FROM t
)
SELECT series, year,
       arg_min(value, month) AS first, arg_max(value, month) AS last,
       CAST(arg_min(month, (-value, month)) FILTER (WHERE value IS NOT NULL) AS INTEGER) AS peak_month,
       max(value) AS peak,
       CAST(arg_min(month, (value, month)) FILTER (WHERE value IS NOT NULL) AS INTEGER) AS trough_month,
       min(value) AS trough
FROM long GROUP BY series, year
