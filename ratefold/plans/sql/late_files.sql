-- Status-200 fetches two or more days after their run date.
SELECT f.fetch_id, f.feed_id, f.run_date, f.fetched_at,
    CAST(floor(epoch(f.fetched_at - CAST(f.run_date AS TIMESTAMP)) / 3600) AS BIGINT) AS lag_hours,
    EXISTS (SELECT 1 FROM rate_fetches e WHERE e.feed_id = f.feed_id AND e.run_date = f.run_date AND e.status = 200
            AND (e.fetched_at < f.fetched_at OR (e.fetched_at = f.fetched_at AND e.fetch_id < f.fetch_id))) AS supersedes
FROM rate_fetches f
WHERE f.status = 200 AND f.fetched_at >= CAST(f.run_date + INTERVAL 2 DAY AS TIMESTAMP)
