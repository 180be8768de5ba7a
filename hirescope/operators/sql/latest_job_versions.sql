, p AS (
    SELECT job_id, posting_id, via,
        CASE WHEN regexp_full_match(date_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN try_cast(date_time AS TIMESTAMP) END AS ts
    FROM raw_postings
),
latest AS (
    SELECT job_id, posting_id FROM (
        SELECT job_id, posting_id,
               row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, posting_id DESC) AS rn
        FROM p WHERE ts IS NOT NULL) WHERE rn = 1
)
SELECT g.job_id, l.posting_id, g.times_seen, g.first_seen, g.last_seen, g.boards
FROM (SELECT job_id, CAST(count(*) AS BIGINT) AS times_seen, min(ts) AS first_seen, max(ts) AS last_seen,
             CAST(count(DISTINCT CASE WHEN ts IS NOT NULL THEN via END) AS BIGINT) AS boards
      FROM p GROUP BY job_id) g
LEFT JOIN latest l USING (job_id)
