, long AS (
    SELECT d.dimension, d.value, year, salary_standardized AS pay
    FROM cohort_x, unnest([struct_pack(dimension := 'job_level', value := job_level), struct_pack(dimension := 'platform', value := platform),
                           struct_pack(dimension := 'state', value := state),
                           struct_pack(dimension := 'remote', value := CAST(remote AS VARCHAR))]) AS u(d)
    WHERE salary_standardized IS NOT NULL
),
whole AS (
    SELECT count(*) FILTER (WHERE year = 2023) AS n1, count(*) FILTER (WHERE year = 2024) AS n2,
           CAST(sum(salary_standardized) FILTER (WHERE year = 2023) AS DOUBLE) / count(*) FILTER (WHERE year = 2023) AS m1,
           CAST(sum(salary_standardized) FILTER (WHERE year = 2024) AS DOUBLE) / count(*) FILTER (WHERE year = 2024) AS m2
    FROM cohort_x WHERE salary_standardized IS NOT NULL
),
groups AS (
    SELECT dimension, value, count(*) FILTER (WHERE year = 2023) / any_value(n1) AS share_2023,
           count(*) FILTER (WHERE year = 2024) / any_value(n2) AS share_2024,
           CAST(sum(pay) FILTER (WHERE year = 2023) AS DOUBLE) / count(*) FILTER (WHERE year = 2023) AS mean_2023,
           CAST(sum(pay) FILTER (WHERE year = 2024) AS DOUBLE) / count(*) FILTER (WHERE year = 2024) AS mean_2024,
           (any_value(m1) + any_value(m2)) / 2 AS m
    FROM long, whole WHERE n1 > 0 AND n2 > 0
    GROUP BY dimension, value
)
SELECT dimension, value, share_2023, share_2024, mean_2023, mean_2024,
       round((coalesce(mean_2024, mean_2023) - coalesce(mean_2023, mean_2024)) * (share_2023 + share_2024) / 2, 2) AS pay_effect,
       round((share_2024 - share_2023) * ((coalesce(mean_2023, mean_2024) + coalesce(mean_2024, mean_2023)) / 2 - m), 2) AS mix_effect
FROM groups
