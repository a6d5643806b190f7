-- Clean typed quotes of every status-200 fetch: lenient conversion, rows without NULLs.
WITH conv AS (
    SELECT l.fetch_id, l.line_no, f.feed_id,
        CASE WHEN regexp_full_match(l.coMoeda, '[0-9]+') THEN TRY_CAST(l.coMoeda AS INTEGER) END AS coMoeda,
        CASE WHEN regexp_full_match(l.dtReferencia, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(l.dtReferencia, '%d/%m/%Y')::DATE END AS dtReferencia,
        NULLIF(l.tpMoeda, '') AS tpMoeda,
        NULLIF(l.noMoeda, '') AS noMoeda,
        CASE WHEN regexp_full_match(replace(l.txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(replace(l.txCompra, ',', '.') AS DECIMAL(15,8)) END AS txCompra,
        CASE WHEN regexp_full_match(replace(l.txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(replace(l.txVenda, ',', '.') AS DECIMAL(15,8)) END AS txVenda,
        CASE WHEN regexp_full_match(replace(l.parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(replace(l.parCompra, ',', '.') AS DECIMAL(15,8)) END AS parCompra,
        CASE WHEN regexp_full_match(replace(l.parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST(replace(l.parVenda, ',', '.') AS DECIMAL(15,8)) END AS parVenda
    FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200
)
SELECT * FROM conv
WHERE coMoeda IS NOT NULL AND dtReferencia IS NOT NULL AND tpMoeda IS NOT NULL AND noMoeda IS NOT NULL
  AND txCompra IS NOT NULL AND txVenda IS NOT NULL AND parCompra IS NOT NULL AND parVenda IS NOT NULL
