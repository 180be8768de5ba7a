SELECT posting_id, regexp_replace(description, '[\r\n]+', ' ', 'g') AS description FROM raw_postings
