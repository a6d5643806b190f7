-- Fetch times three hours earlier.
SELECT fetch_id, fetched_at - INTERVAL 3 HOUR AS shifted FROM rate_fetches
