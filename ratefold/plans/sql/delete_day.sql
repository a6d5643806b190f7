-- The stored table without rows dated 2025-03-14.
SELECT feed_id, coMoeda, dtReferencia, dtExecucaoDag, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda FROM rate_store WHERE dtReferencia IS DISTINCT FROM DATE '2025-03-14'
