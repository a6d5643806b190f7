-- One usable stored quote per feed, currency and date: the one loaded last.
SELECT feed_id, coMoeda, dtReferencia AS quote_date, txCompra, txVenda FROM rate_store
WHERE dtReferencia IS NOT NULL AND txCompra IS NOT NULL AND txVenda IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, coMoeda, dtReferencia ORDER BY dtExecucaoDag DESC NULLS LAST, txCompra DESC, txVenda DESC) = 1
