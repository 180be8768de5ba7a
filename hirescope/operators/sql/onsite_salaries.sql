SELECT posting_id, CAST(round(salary_standardized, 2) AS DOUBLE) AS salary FROM cohort_x WHERE NOT remote
