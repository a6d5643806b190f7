-- For every currency and day of 2025, the last quote of that day or earlier.
WITH quotes AS {stored_quotes},
days AS (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day),
wanted AS (SELECT * FROM (SELECT DISTINCT feed_id, coMoeda FROM quotes), days)
SELECT w.feed_id, w.coMoeda, w.day, q.quote_date, q.txCompra, q.txVenda
FROM wanted w ASOF JOIN quotes q ON w.feed_id = q.feed_id AND w.coMoeda = q.coMoeda AND w.day >= q.quote_date
