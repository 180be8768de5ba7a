SELECT company_name, remote, onsite, remote / (remote + onsite) AS share, onsite = 0 AS remote_only FROM (
    SELECT company_name, CAST(count(*) FILTER (WHERE remote) AS BIGINT) AS remote,
           CAST(count(*) FILTER (WHERE NOT remote) AS BIGINT) AS onsite
    FROM cohort_x WHERE company_name IS NOT NULL GROUP BY company_name)
