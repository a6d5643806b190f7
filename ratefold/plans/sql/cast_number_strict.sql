-- Strict rate conversion per present field, flagged when invalid.
SELECT fetch_id, line_no, 'txCompra' AS field, CASE WHEN regexp_full_match(replace(txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txCompra, ',', '.') AS DECIMAL(15,8)) END AS value, (CASE WHEN regexp_full_match(replace(txCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txCompra, ',', '.') AS DECIMAL(15,8)) END) IS NOT NULL AS valid FROM rate_lines WHERE NOT (txCompra IS NULL OR txCompra = '' OR txCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>'))
UNION ALL
SELECT fetch_id, line_no, 'txVenda' AS field, CASE WHEN regexp_full_match(replace(txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txVenda, ',', '.') AS DECIMAL(15,8)) END AS value, (CASE WHEN regexp_full_match(replace(txVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(txVenda, ',', '.') AS DECIMAL(15,8)) END) IS NOT NULL AS valid FROM rate_lines WHERE NOT (txVenda IS NULL OR txVenda = '' OR txVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>'))
UNION ALL
SELECT fetch_id, line_no, 'parCompra' AS field, CASE WHEN regexp_full_match(replace(parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parCompra, ',', '.') AS DECIMAL(15,8)) END AS value, (CASE WHEN regexp_full_match(replace(parCompra, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parCompra, ',', '.') AS DECIMAL(15,8)) END) IS NOT NULL AS valid FROM rate_lines WHERE NOT (parCompra IS NULL OR parCompra = '' OR parCompra IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>'))
UNION ALL
SELECT fetch_id, line_no, 'parVenda' AS field, CASE WHEN regexp_full_match(replace(parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parVenda, ',', '.') AS DECIMAL(15,8)) END AS value, (CASE WHEN regexp_full_match(replace(parVenda, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(parVenda, ',', '.') AS DECIMAL(15,8)) END) IS NOT NULL AS valid FROM rate_lines WHERE NOT (parVenda IS NULL OR parVenda = '' OR parVenda IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>'))
