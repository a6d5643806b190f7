-- Found days whose strict and lenient batches differ as bags of quotes.
WITH found AS {skip_missing},
strict AS (SELECT fetch_id, dtReferencia, coMoeda, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda FROM {drop_incomplete} WHERE fetch_id NOT IN (SELECT fetch_id FROM {checked_lines} WHERE refused)),
lenient AS (SELECT fetch_id, dtReferencia, coMoeda, tpMoeda, noMoeda, txCompra, txVenda, parCompra, parVenda FROM {sql_projection} WHERE fetch_id NOT IN (SELECT fetch_id FROM {enforce_contract})),
more_strict AS (SELECT fetch_id, count(*) AS n FROM (SELECT * FROM strict EXCEPT ALL SELECT * FROM lenient) GROUP BY fetch_id),
more_lenient AS (SELECT fetch_id, count(*) AS n FROM (SELECT * FROM lenient EXCEPT ALL SELECT * FROM strict) GROUP BY fetch_id),
compared AS (
    SELECT feed_id, run_date, fetch_id, fetch_id NOT IN (SELECT fetch_id FROM {checked_lines} WHERE refused) AS strict_loads,
        fetch_id NOT IN (SELECT fetch_id FROM {enforce_contract}) AS lenient_loads, coalesce(s.n, 0) AS only_strict, coalesce(l.n, 0) AS only_lenient
    FROM found LEFT JOIN more_strict s USING (fetch_id) LEFT JOIN more_lenient l USING (fetch_id)
)
SELECT * FROM compared WHERE only_strict > 0 OR only_lenient > 0 OR strict_loads <> lenient_loads
