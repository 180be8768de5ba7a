SELECT platform AS platform_name, CAST(salary_standardized AS DOUBLE) AS salary_standardized
FROM cohort_x WHERE platform IN ('Upwork', 'LinkedIn', 'ZipRecruiter', 'Indeed', 'Snagajob', 'BeBee', 'Built In', 'aijobs.net', 'The Elite Job', 'Ladders')
