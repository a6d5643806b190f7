-- Scan with missing-value tokens as NULL and a BIGINT code.
WITH t AS (
    SELECT l.fetch_id, l.line_no,
        CASE WHEN l.dtReferencia IS NULL OR l.dtReferencia = '' OR l.dtReferencia IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.dtReferencia END AS dtReferencia,
        CASE WHEN l.coMoeda IS NULL OR l.coMoeda = '' OR l.coMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.coMoeda END AS coMoeda,
        CASE WHEN l.tpMoeda IS NULL OR l.tpMoeda = '' OR l.tpMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.tpMoeda END AS tpMoeda,
        CASE WHEN l.noMoeda IS NULL OR l.noMoeda = '' OR l.noMoeda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.noMoeda END AS noMoeda,
        CASE WHEN l.txCompra IS NULL OR l.txCompra = '' OR l.txCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.txCompra END AS txCompra,
        CASE WHEN l.txVenda IS NULL OR l.txVenda = '' OR l.txVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.txVenda END AS txVenda,
        CASE WHEN l.parCompra IS NULL OR l.parCompra = '' OR l.parCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.parCompra END AS parCompra,
        CASE WHEN l.parVenda IS NULL OR l.parVenda = '' OR l.parVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>') THEN NULL ELSE l.parVenda END AS parVenda
    FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200
)
SELECT fetch_id, line_no, dtReferencia,
    CASE WHEN regexp_full_match(coMoeda, '[0-9]+') THEN TRY_CAST(coMoeda AS BIGINT) END AS coMoeda,
    tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda
FROM t
