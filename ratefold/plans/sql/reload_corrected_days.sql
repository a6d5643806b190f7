-- Stored days that differ from what a lenient load of all files would leave for them.
WITH candidates AS (
    SELECT feed_id, run_date AS dtReferencia, fetch_id FROM {guarded_publish} g
    WHERE published AND EXISTS (SELECT 1 FROM rate_store s WHERE s.feed_id = g.feed_id AND s.dtReferencia = g.run_date)
), old AS (SELECT feed_id, dtReferencia, coMoeda, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda FROM rate_store SEMI JOIN candidates USING (feed_id, dtReferencia)),
new AS (SELECT feed_id, dtReferencia, coMoeda, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda FROM {load_quotes_lenient} SEMI JOIN candidates USING (feed_id, dtReferencia)),
gone AS (SELECT feed_id, dtReferencia, count(*) AS n FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new) GROUP BY ALL),
added AS (SELECT feed_id, dtReferencia, count(*) AS n FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old) GROUP BY ALL)
SELECT feed_id, dtReferencia AS run_date, fetch_id, coalesce(g.n, 0) AS only_stored, coalesce(a.n, 0) AS only_files
FROM candidates LEFT JOIN gone g USING (feed_id, dtReferencia) LEFT JOIN added a USING (feed_id, dtReferencia)
WHERE g.n > 0 OR a.n > 0
