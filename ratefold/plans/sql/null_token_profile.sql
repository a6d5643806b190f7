-- Absent, empty and missing-value-token fields per feed and field.
WITH u AS (
    SELECT f.feed_id, 'dtReferencia' AS field, l.dtReferencia AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 UNION ALL SELECT f.feed_id, 'coMoeda' AS field, l.coMoeda AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 UNION ALL SELECT f.feed_id, 'tpMoeda' AS field, l.tpMoeda AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 UNION ALL SELECT f.feed_id, 'noMoeda' AS field, l.noMoeda AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 UNION ALL SELECT f.feed_id, 'txCompra' AS field, l.txCompra AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 UNION ALL SELECT f.feed_id, 'txVenda' AS field, l.txVenda AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 UNION ALL SELECT f.feed_id, 'parCompra' AS field, l.parCompra AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 UNION ALL SELECT f.feed_id, 'parVenda' AS field, l.parVenda AS v FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200
), k AS (
    SELECT feed_id, field,
        CASE WHEN v IS NULL THEN 'absent' WHEN v = '' THEN 'empty' WHEN v IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN 'token' END AS kind
    FROM u
)
SELECT feed_id, field, kind, count(*) AS n FROM k WHERE kind IS NOT NULL GROUP BY feed_id, field, kind
