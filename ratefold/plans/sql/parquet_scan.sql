-- The stored quote table as it is.
SELECT feed_id, coMoeda, dtReferencia, dtExecucaoDag, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda FROM rate_store
