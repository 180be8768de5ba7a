SELECT posting_id, location AS raw_location, coalesce(location, 'Anywhere') AS location
FROM raw_postings
