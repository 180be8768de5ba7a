SELECT *, substr(date_time, 1, 7) AS scrape_month FROM raw_postings
