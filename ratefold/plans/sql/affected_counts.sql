-- Deleted and loaded rows per replaced day.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM rate_fetches 
), status AS (SELECT * FROM ranked WHERE rn = 1 ),
found AS (SELECT fetch_id, feed_id, run_date FROM status WHERE status = 200),
batch AS (
    SELECT l.fetch_id, f.feed_id, f.run_date,
    CASE WHEN regexp_full_match(l.coMoeda, '[0-9]+') THEN TRY_CAST(l.coMoeda AS INTEGER) END AS coMoeda,
    CASE WHEN regexp_full_match(l.dtReferencia, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(l.dtReferencia, '%d/%m/%Y')::DATE END AS dtReferencia,
    TIMESTAMP '2026-01-15 17:00:00' AS dtExecucaoDag,
    NULLIF(l.tpMoeda, '') AS tpMoeda,
    NULLIF(l.noMoeda, '') AS noMoeda,
    CASE WHEN regexp_full_match(replace(l.txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(l.txCompra, ',', '.') AS DECIMAL(15,8)) END AS txCompra,
    CASE WHEN regexp_full_match(replace(l.txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(l.txVenda, ',', '.') AS DECIMAL(15,8)) END AS txVenda,
    CASE WHEN regexp_full_match(replace(l.parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(l.parCompra, ',', '.') AS DECIMAL(15,8)) END AS parCompra,
    CASE WHEN regexp_full_match(replace(l.parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(l.parVenda, ',', '.') AS DECIMAL(15,8)) END AS parVenda,
    (CASE WHEN regexp_full_match(l.coMoeda, '[0-9]+') THEN TRY_CAST(l.coMoeda AS INTEGER) END IS NULL
        OR length(NULLIF(l.tpMoeda, '')) > 3
        OR length(NULLIF(l.noMoeda, '')) > 3
        OR (regexp_full_match(replace(l.txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.txCompra, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.txCompra, ',', '.') AS DECIMAL(38,8))) >= 10000000))
        OR (regexp_full_match(replace(l.txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.txVenda, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.txVenda, ',', '.') AS DECIMAL(38,8))) >= 10000000))
        OR (regexp_full_match(replace(l.parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.parCompra, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.parCompra, ',', '.') AS DECIMAL(38,8))) >= 10000000))
        OR (regexp_full_match(replace(l.parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.parVenda, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.parVenda, ',', '.') AS DECIMAL(38,8))) >= 10000000))) AS bad
    FROM rate_lines l JOIN found f USING (fetch_id)
), viol AS (SELECT fetch_id, count(*) FILTER (WHERE bad) AS nv FROM batch GROUP BY fetch_id),
ok AS (SELECT f.* FROM found f LEFT JOIN viol v USING (fetch_id) WHERE coalesce(v.nv, 0) = 0),
deleted AS (
    SELECT o.feed_id, o.run_date, count(s.feed_id) AS deleted
    FROM ok o LEFT JOIN rate_store s ON s.feed_id = o.feed_id AND s.dtReferencia = o.run_date
    GROUP BY o.feed_id, o.run_date
), loaded AS (
    SELECT o.feed_id, o.run_date, count(b.fetch_id) AS loaded
    FROM ok o LEFT JOIN batch b USING (fetch_id) GROUP BY o.feed_id, o.run_date
), target AS (
    SELECT s.feed_id, s.coMoeda, s.dtReferencia, s.dtExecucaoDag, s.tpMoeda, s.noMoeda, s.txCompra, s.txVenda, s.parCompra, s.parVenda
    FROM rate_store s
    WHERE NOT EXISTS (SELECT 1 FROM ok o WHERE o.feed_id = s.feed_id AND o.run_date = s.dtReferencia)
    UNION ALL
    SELECT b.feed_id, b.coMoeda, b.dtReferencia, b.dtExecucaoDag, b.tpMoeda, b.noMoeda, b.txCompra, b.txVenda, b.parCompra, b.parVenda
    FROM batch b JOIN ok o USING (fetch_id)
)
SELECT d.feed_id, d.run_date, d.deleted, l.loaded FROM deleted d JOIN loaded l USING (feed_id, run_date)
