-- Attempts, latest status and outcome per feed day.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM rate_fetches
)
SELECT r.feed_id, r.run_date, a.attempts, r.fetch_id AS last_fetch_id, r.status AS last_status,
    CASE WHEN r.status = 200 THEN 'found' WHEN r.status = 404 THEN 'missing' ELSE 'failed' END AS outcome,
    a.ok_attempts, a.first_ok_at
FROM ranked r JOIN (
    SELECT feed_id, run_date, count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS ok_attempts,
        min(fetched_at) FILTER (WHERE status = 200) AS first_ok_at
    FROM rate_fetches GROUP BY feed_id, run_date
) a USING (feed_id, run_date)
WHERE r.rn = 1
