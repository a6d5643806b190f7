-- Groups of identical lines within one status-200 file.
SELECT l.fetch_id, min(l.line_no) AS first_line_no, count(*) AS copies
FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200
GROUP BY l.fetch_id, l.dtReferencia, l.coMoeda, l.tpMoeda, l.noMoeda, l.txCompra, l.txVenda, l.parCompra, l.parVenda
HAVING count(*) >= 2
