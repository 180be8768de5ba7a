SELECT CAST((SELECT count(*) FROM clean) AS BIGINT) AS total_postings,
       CAST(count(*) AS BIGINT) AS cohort_postings,
       count(*) / (SELECT count(*) FROM clean) AS cohort_share,
       CAST(count(DISTINCT company_name) AS BIGINT) AS companies,
       CAST(count(DISTINCT state) AS BIGINT) AS states,
       CAST(min(salary_standardized) AS DOUBLE) AS min_salary,
       CAST(max(salary_standardized) AS DOUBLE) AS max_salary
FROM cohort_x
