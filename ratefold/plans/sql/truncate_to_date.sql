-- Calendar date of each fetch time.
SELECT fetch_id, CAST(fetched_at AS DATE) AS fetched_date FROM rate_fetches
