SELECT posting_id, title, job_main FROM raw_x
