-- The first five lines of every status-200 file.
SELECT fetch_id, line_no, dtReferencia, coMoeda, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda
FROM (SELECT l.*, row_number() OVER (PARTITION BY l.fetch_id ORDER BY l.line_no) AS r FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200)
WHERE r <= 5
