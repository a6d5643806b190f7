-- Stored quotes with two or more rows per feed, currency and date.
SELECT feed_id, coMoeda, dtReferencia, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_rows
FROM (
    SELECT feed_id, coMoeda, dtReferencia, dtExecucaoDag, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda, count(*) AS n
    FROM rate_store
    GROUP BY ALL
)
GROUP BY feed_id, coMoeda, dtReferencia
HAVING sum(n) >= 2
