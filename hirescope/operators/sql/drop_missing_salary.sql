SELECT posting_id, salary FROM raw_postings WHERE salary IS NOT NULL
