SELECT posting_id, title, job_level FROM raw_x
