-- Lenient rate conversion of every line.
SELECT fetch_id, line_no, CASE WHEN regexp_full_match(replace(txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txCompra, ',', '.') AS DECIMAL(15,8)) END AS txCompra, CASE WHEN regexp_full_match(replace(txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txVenda, ',', '.') AS DECIMAL(15,8)) END AS txVenda, CASE WHEN regexp_full_match(replace(parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parCompra, ',', '.') AS DECIMAL(15,8)) END AS parCompra, CASE WHEN regexp_full_match(replace(parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parVenda, ',', '.') AS DECIMAL(15,8)) END AS parVenda FROM rate_lines
