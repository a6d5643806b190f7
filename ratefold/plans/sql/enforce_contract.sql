-- One row per line and broken column rule.
SELECT l.fetch_id, l.line_no, 'coMoeda_null' AS rule FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 WHERE CASE WHEN regexp_full_match(l.coMoeda, '[0-9]+') THEN TRY_CAST(l.coMoeda AS INTEGER) END IS NULL
UNION ALL
SELECT l.fetch_id, l.line_no, 'tpMoeda_length' AS rule FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 WHERE length(NULLIF(l.tpMoeda, '')) > 3
UNION ALL
SELECT l.fetch_id, l.line_no, 'noMoeda_length' AS rule FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 WHERE length(NULLIF(l.noMoeda, '')) > 3
UNION ALL
SELECT l.fetch_id, l.line_no, 'txCompra_range' AS rule FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 WHERE (regexp_full_match(replace(l.txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.txCompra, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.txCompra, ',', '.') AS DECIMAL(38,8))) >= 10000000))
UNION ALL
SELECT l.fetch_id, l.line_no, 'txVenda_range' AS rule FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 WHERE (regexp_full_match(replace(l.txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.txVenda, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.txVenda, ',', '.') AS DECIMAL(38,8))) >= 10000000))
UNION ALL
SELECT l.fetch_id, l.line_no, 'parCompra_range' AS rule FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 WHERE (regexp_full_match(replace(l.parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.parCompra, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.parCompra, ',', '.') AS DECIMAL(38,8))) >= 10000000))
UNION ALL
SELECT l.fetch_id, l.line_no, 'parVenda_range' AS rule FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200 WHERE (regexp_full_match(replace(l.parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(replace(l.parVenda, ',', '.') AS DECIMAL(38,8)) IS NULL OR abs(TRY_CAST(replace(l.parVenda, ',', '.') AS DECIMAL(38,8))) >= 10000000))
