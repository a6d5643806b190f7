-- Mean and closing rates over the dates quoted in each month.
SELECT feed_id, coMoeda, date_trunc('month', quote_date)::DATE AS month, count(*) AS days,
    sum(txCompra)::DOUBLE / count(*) AS avg_txCompra, sum(txVenda)::DOUBLE / count(*) AS avg_txVenda,
    max(quote_date) AS closing_date, arg_max(txCompra, quote_date) AS closing_txCompra, arg_max(txVenda, quote_date) AS closing_txVenda
FROM {stored_quotes} GROUP BY ALL
