SELECT posting_id, work_from_home AS raw_work_from_home, coalesce(work_from_home, 'false') AS work_from_home
FROM raw_postings
