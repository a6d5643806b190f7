-- Every logged line: has it a missing field, and would the strict load refuse its file for it?
WITH missing AS (
    SELECT *, list_transform([dtReferencia, coMoeda, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda],
        lambda x: x IS NULL OR x IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '#N/A', '<NA>')) AS m
    FROM rate_lines
)
SELECT fetch_id, line_no, list_bool_or(m) AS incomplete,
    (NOT m[1] AND CASE WHEN regexp_full_match(dtReferencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y') END IS NULL)
    OR (NOT m[2] AND CASE WHEN regexp_full_match(coMoeda, '[0-9]+') THEN TRY_CAST(coMoeda AS INTEGER) END IS NULL)
    OR list_bool_or(list_transform([txCompra, txVenda, parCompra, parVenda], lambda x, i: NOT m[i + 4]
        AND CASE WHEN regexp_full_match(replace(x, ',', '.'), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(replace(x, ',', '.') AS DECIMAL(15,8)) END IS NULL))
    OR (NOT list_bool_or(m) AND (length(tpMoeda) > 3 OR length(noMoeda) > 3)) AS refused
FROM missing
