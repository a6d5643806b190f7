-- Strict conversion: files with a malformed field give nothing; rows with a missing field go.
WITH 
lines AS (SELECT l.*, f.feed_id, f.run_date FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200),
flagged AS (SELECT *, ((NOT (coMoeda IS NULL OR coMoeda = '' OR coMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (regexp_full_match(coMoeda, '[0-9]+') AND TRY_CAST(coMoeda AS INTEGER) IS NOT NULL))
        OR (NOT (dtReferencia IS NULL OR dtReferencia = '' OR dtReferencia IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND CASE WHEN regexp_full_match(dtReferencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y')::DATE END IS NULL)
        OR (NOT (txCompra IS NULL OR txCompra = '' OR txCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txCompra, ',', '.') AS DECIMAL(15,8)) END) IS NULL)
        OR (NOT (txVenda IS NULL OR txVenda = '' OR txVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txVenda, ',', '.') AS DECIMAL(15,8)) END) IS NULL)
        OR (NOT (parCompra IS NULL OR parCompra = '' OR parCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parCompra, ',', '.') AS DECIMAL(15,8)) END) IS NULL)
        OR (NOT (parVenda IS NULL OR parVenda = '' OR parVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND (CASE WHEN regexp_full_match(replace(parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parVenda, ',', '.') AS DECIMAL(15,8)) END) IS NULL)) AS bad FROM lines),
rejected AS (SELECT DISTINCT fetch_id FROM flagged WHERE bad),
kept AS (
    SELECT fetch_id, line_no, feed_id, run_date,
    CASE WHEN regexp_full_match(coMoeda, '[0-9]+') THEN TRY_CAST(coMoeda AS INTEGER) END AS coMoeda,
    CASE WHEN regexp_full_match(dtReferencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y')::DATE END AS dtReferencia,
    tpMoeda AS tpMoeda,
    noMoeda AS noMoeda,
    CASE WHEN regexp_full_match(replace(txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txCompra, ',', '.') AS DECIMAL(15,8)) END AS txCompra,
    CASE WHEN regexp_full_match(replace(txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txVenda, ',', '.') AS DECIMAL(15,8)) END AS txVenda,
    CASE WHEN regexp_full_match(replace(parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parCompra, ',', '.') AS DECIMAL(15,8)) END AS parCompra,
    CASE WHEN regexp_full_match(replace(parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parVenda, ',', '.') AS DECIMAL(15,8)) END AS parVenda
    FROM flagged
    WHERE fetch_id NOT IN (SELECT fetch_id FROM rejected) AND (NOT (dtReferencia IS NULL OR dtReferencia = '' OR dtReferencia IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (coMoeda IS NULL OR coMoeda = '' OR coMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (tpMoeda IS NULL OR tpMoeda = '' OR tpMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (noMoeda IS NULL OR noMoeda = '' OR noMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (txCompra IS NULL OR txCompra = '' OR txCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (txVenda IS NULL OR txVenda = '' OR txVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (parCompra IS NULL OR parCompra = '' OR parCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) AND NOT (parVenda IS NULL OR parVenda = '' OR parVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')))
)
SELECT fetch_id, line_no, feed_id, coMoeda, dtReferencia, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda FROM kept
