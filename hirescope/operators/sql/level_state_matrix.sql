SELECT state,
       CAST(count(*) FILTER (WHERE job_level = 'Intern') AS BIGINT) AS intern,
       CAST(count(*) FILTER (WHERE job_level = 'Entry-Level') AS BIGINT) AS entry_level,
       CAST(count(*) FILTER (WHERE job_level = 'Junior') AS BIGINT) AS junior,
       CAST(count(*) FILTER (WHERE job_level = 'Associate') AS BIGINT) AS associate,
       CAST(count(*) FILTER (WHERE job_level = 'Senior') AS BIGINT) AS senior,
       CAST(count(*) FILTER (WHERE job_level = 'Lead') AS BIGINT) AS lead,
       CAST(count(*) FILTER (WHERE job_level = 'Manager') AS BIGINT) AS manager,
       CAST(count(*) FILTER (WHERE job_level = 'Principal') AS BIGINT) AS principal,
       CAST(count(*) FILTER (WHERE job_level = 'Director') AS BIGINT) AS director,
       CAST(count(*) FILTER (WHERE job_level = 'Vice President') AS BIGINT) AS vice_president
FROM cohort_x WHERE state IS NOT NULL AND job_level IS NOT NULL GROUP BY state
