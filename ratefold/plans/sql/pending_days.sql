-- Calendar days not shown as done by the audit log.
WITH cal AS (
    SELECT feed_id, base_url, CAST(d AS DATE) AS run_date
    FROM rate_feeds, generate_series(CAST(start_date AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS g(d)
    WHERE start_date <= DATE '2025-12-31'
)
SELECT c.feed_id, c.run_date, strftime(c.run_date, '%Y%m%d') || '.csv' AS file_name,
    EXISTS (SELECT 1 FROM rate_fetches f WHERE f.feed_id = c.feed_id AND f.run_date = c.run_date) AS has_fetch
FROM cal c
WHERE NOT EXISTS (
    SELECT 1 FROM load_audit a WHERE a.feed_id = c.feed_id AND a.noArquivo = strftime(c.run_date, '%Y%m%d') || '.csv' AND (dsObservacao LIKE 'Sucesso: %' OR dsObservacao = 'Arquivo não encontrado no Banco Central' OR regexp_full_match(dsObservacao, '[0-9]+ registros deletados, [0-9]+ carregados'))
)
