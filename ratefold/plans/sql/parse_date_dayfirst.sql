-- Day-first dates with 1 or 2 digit day and month.
SELECT fetch_id, line_no, dtReferencia, CASE WHEN regexp_full_match(dtReferencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y')::DATE END AS parsed,
    CASE WHEN (dtReferencia IS NULL OR dtReferencia = '' OR dtReferencia IN ('NA','N/A','NULL','null','NaN','nan','None','n/a','#N/A','<NA>')) THEN NULL ELSE (CASE WHEN regexp_full_match(dtReferencia, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y')::DATE END) IS NOT NULL END AS valid
FROM rate_lines WHERE dtReferencia IS NOT NULL
