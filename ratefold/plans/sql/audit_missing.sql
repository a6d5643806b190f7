-- Audit rows of days whose latest fetch is 404.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM rate_fetches
)
SELECT feed_id, strftime(run_date, '%Y%m%d') || '.csv' AS noArquivo, TIMESTAMP '2026-01-15 20:00:00' AS dtExecucao,
    'Arquivo não encontrado no Banco Central' AS dsObservacao
FROM ranked WHERE rn = 1 AND status = 404
