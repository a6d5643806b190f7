-- Quotes in force that differ by over 2 percent from those of the latest earlier day with one.
WITH quotes AS (SELECT * FROM {own_day_quotes} WHERE fetch_id IN (SELECT fetch_id FROM {skip_missing})),
paired AS (
    SELECT q.feed_id, q.run_date, q.coMoeda, q.fetch_id, q.line_no, q.txCompra, q.txVenda,
        p.run_date AS previous_date, p.txCompra AS previous_txCompra, p.txVenda AS previous_txVenda
    FROM quotes q ASOF JOIN quotes p ON q.feed_id = p.feed_id AND q.coMoeda = p.coMoeda AND q.run_date > p.run_date
)
SELECT * FROM paired
WHERE abs(txCompra - previous_txCompra) * 100 > abs(previous_txCompra) * 2 OR abs(txVenda - previous_txVenda) * 100 > abs(previous_txVenda) * 2
