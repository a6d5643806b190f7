-- Audit rows of successful strict loads.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM rate_fetches
), status AS (SELECT * FROM ranked WHERE rn = 1),
found AS (SELECT fetch_id, feed_id, run_date FROM status WHERE status = 200),
lines AS (SELECT l.*, f.feed_id, f.run_date FROM rate_lines l JOIN found f USING (fetch_id)),
flagged AS (SELECT *, ((NOT (coMoeda IS NULL OR coMoeda = '' OR coMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (regexp_full_match(coMoeda, '[0-9]+') AND TRY_CAST(coMoeda AS INTEGER) IS NOT NULL))
        OR (NOT (dtReferencia IS NULL OR dtReferencia = '' OR dtReferencia IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND CASE WHEN regexp_full_match(dtReferencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y')::DATE END IS NULL)
        OR (NOT (txCompra IS NULL OR txCompra = '' OR txCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txCompra, ',', '.') AS DECIMAL(15,8)) END) IS NULL)
        OR (NOT (txVenda IS NULL OR txVenda = '' OR txVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txVenda, ',', '.') AS DECIMAL(15,8)) END) IS NULL)
        OR (NOT (parCompra IS NULL OR parCompra = '' OR parCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parCompra, ',', '.') AS DECIMAL(15,8)) END) IS NULL)
        OR (NOT (parVenda IS NULL OR parVenda = '' OR parVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parVenda, ',', '.') AS DECIMAL(15,8)) END) IS NULL)) AS bad, (NOT (dtReferencia IS NULL OR dtReferencia = '' OR dtReferencia IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (coMoeda IS NULL OR coMoeda = '' OR coMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (tpMoeda IS NULL OR tpMoeda = '' OR tpMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (noMoeda IS NULL OR noMoeda = '' OR noMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (txCompra IS NULL OR txCompra = '' OR txCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (txVenda IS NULL OR txVenda = '' OR txVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (parCompra IS NULL OR parCompra = '' OR parCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (parVenda IS NULL OR parVenda = '' OR parVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>'))) AS complete FROM lines),
kept AS (
    SELECT fetch_id, feed_id, run_date,
    CASE WHEN regexp_full_match(coMoeda, '[0-9]+') THEN TRY_CAST(coMoeda AS INTEGER) END AS coMoeda,
    CASE WHEN regexp_full_match(dtReferencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y')::DATE END AS dtReferencia,
    tpMoeda AS tpMoeda,
    noMoeda AS noMoeda,
    CASE WHEN regexp_full_match(replace(txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txCompra, ',', '.') AS DECIMAL(15,8)) END AS txCompra,
    CASE WHEN regexp_full_match(replace(txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txVenda, ',', '.') AS DECIMAL(15,8)) END AS txVenda,
    CASE WHEN regexp_full_match(replace(parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parCompra, ',', '.') AS DECIMAL(15,8)) END AS parCompra,
    CASE WHEN regexp_full_match(replace(parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parVenda, ',', '.') AS DECIMAL(15,8)) END AS parVenda
    FROM flagged WHERE complete
), failed AS (
    SELECT DISTINCT fetch_id FROM flagged WHERE bad
    UNION SELECT DISTINCT fetch_id FROM kept WHERE length(tpMoeda) > 3 OR length(noMoeda) > 3
), ok AS (SELECT * FROM found WHERE fetch_id NOT IN (SELECT fetch_id FROM failed)),
loaded AS (
    SELECT o.feed_id, o.run_date, count(k.fetch_id) AS loaded FROM ok o LEFT JOIN kept k USING (fetch_id) GROUP BY o.feed_id, o.run_date
), target AS (
    SELECT s.feed_id, s.coMoeda, s.dtReferencia, s.dtExecucaoDag, s.tpMoeda, s.noMoeda, s.txCompra, s.txVenda, s.parCompra, s.parVenda
    FROM rate_store s
    WHERE NOT EXISTS (SELECT 1 FROM ok o WHERE o.feed_id = s.feed_id AND o.run_date = s.dtReferencia)
    UNION ALL
    SELECT k.feed_id, k.coMoeda, k.dtReferencia, CAST(NULL AS TIMESTAMP), k.tpMoeda, k.noMoeda, k.txCompra, k.txVenda, k.parCompra, k.parVenda
    FROM kept k JOIN ok o USING (fetch_id)
)
SELECT feed_id, strftime(run_date, '%Y%m%d') || '.csv' AS noArquivo, TIMESTAMP '2026-01-15 20:00:00' AS dtExecucao,
    'Sucesso: ' || CAST(loaded AS VARCHAR) || ' registros carregados' AS dsObservacao
FROM loaded
