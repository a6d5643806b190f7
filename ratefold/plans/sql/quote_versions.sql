-- Runs of neighbouring files of a feed day that quote a currency with the same values.
WITH files AS (
    SELECT fetch_id, row_number() OVER day AS place, lead(fetched_at) OVER day AS replaced_at FROM rate_fetches WHERE status = 200
    WINDOW day AS (PARTITION BY feed_id, run_date ORDER BY fetched_at, fetch_id)
), placed AS (
    SELECT *, place - row_number() OVER (PARTITION BY feed_id, run_date, coMoeda, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda ORDER BY place) AS run
    FROM {own_day_quotes} JOIN files USING (fetch_id)
), runs AS (
    SELECT feed_id, run_date AS dtReferencia, coMoeda, min(place) AS first, min(fetched_at) AS valid_from, last(replaced_at ORDER BY place) AS valid_to,
        tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda
    FROM placed GROUP BY feed_id, run_date, coMoeda, run, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda
)
SELECT feed_id, dtReferencia, coMoeda, row_number() OVER (PARTITION BY feed_id, dtReferencia, coMoeda ORDER BY first) AS version, valid_from, valid_to,
    tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda
FROM runs
