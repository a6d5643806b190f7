-- Fetch attempts made on 2025-03-14.
SELECT fetch_id, feed_id, run_date, fetched_at, status FROM rate_fetches
WHERE fetched_at >= TIMESTAMP '2025-03-14 00:00:00' AND fetched_at < TIMESTAMP '2025-03-15 00:00:00'
