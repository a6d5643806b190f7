-- Declared-schema scan: INT code when ASCII digits, other fields as text, empty as NULL.
SELECT l.fetch_id, l.line_no,
    NULLIF(l.dtReferencia, '') AS dtReferencia,
    CASE WHEN regexp_full_match(l.coMoeda, '[0-9]+') THEN TRY_CAST(l.coMoeda AS INTEGER) END AS coMoeda,
    NULLIF(l.tpMoeda, '') AS tpMoeda, NULLIF(l.noMoeda, '') AS noMoeda,
    NULLIF(l.txCompra, '') AS txCompra, NULLIF(l.txVenda, '') AS txVenda,
    NULLIF(l.parCompra, '') AS parCompra, NULLIF(l.parVenda, '') AS parVenda
FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200
