-- Lines per status-200 fetch.
SELECT f.fetch_id, count(l.fetch_id) AS n
FROM rate_fetches f LEFT JOIN rate_lines l ON l.fetch_id = f.fetch_id
WHERE f.status = 200 GROUP BY f.fetch_id
