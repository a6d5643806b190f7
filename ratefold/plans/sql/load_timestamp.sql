-- One load time for every fetched line.
SELECT l.fetch_id, l.line_no, TIMESTAMP '2026-01-15 20:00:00' AS loaded_at FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200
