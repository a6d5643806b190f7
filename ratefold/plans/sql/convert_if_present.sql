-- Rate conversion of a batch without parVenda.
SELECT l.fetch_id, l.line_no, CASE WHEN regexp_full_match(replace(l.txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(l.txCompra, ',', '.') AS DECIMAL(15,8)) END AS txCompra, CASE WHEN regexp_full_match(replace(l.txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(l.txVenda, ',', '.') AS DECIMAL(15,8)) END AS txVenda, CASE WHEN regexp_full_match(replace(l.parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(l.parCompra, ',', '.') AS DECIMAL(15,8)) END AS parCompra FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200
