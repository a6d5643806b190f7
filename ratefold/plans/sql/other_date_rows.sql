-- Lines dated another day than their file's run date.
SELECT * FROM (SELECT l.fetch_id, l.line_no, f.run_date, CASE WHEN regexp_full_match(l.dtReferencia, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(l.dtReferencia, '%d/%m/%Y')::DATE END AS line_date FROM rate_lines l JOIN rate_fetches f ON f.fetch_id = l.fetch_id AND f.status = 200)
WHERE line_date IS NOT NULL AND line_date <> run_date
