-- Feed days whose latest fetch has status 200.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM rate_fetches
)
SELECT feed_id, run_date, fetch_id FROM ranked WHERE rn = 1 AND status = 200
