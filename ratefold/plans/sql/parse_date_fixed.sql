-- dd/MM/yyyy dates, NULL when they do not parse.
SELECT fetch_id, line_no, CASE WHEN regexp_full_match(dtReferencia, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dtReferencia, '%d/%m/%Y')::DATE END AS parsed FROM rate_lines
