-- Last audited count per file against the stored rows of its date.
WITH last AS (
    SELECT feed_id, noArquivo, arg_max(dsObservacao, (dtExecucao, coControleExecucao)) AS msg
    FROM load_audit WHERE noArquivo IS NOT NULL GROUP BY feed_id, noArquivo
), counted AS (
    SELECT feed_id, noArquivo,
        CAST(coalesce(NULLIF(regexp_extract(msg, '^Sucesso: ([0-9]+) registros carregados$', 1), ''),
                      NULLIF(regexp_extract(msg, '^[0-9]+ registros deletados, ([0-9]+) carregados$', 1), '')) AS BIGINT) AS audited,
        CASE WHEN regexp_full_match(substr(noArquivo, 1, 8), '[0-9]{8}') THEN try_strptime(substr(noArquivo, 1, 8), '%Y%m%d')::DATE END AS d
    FROM last
    WHERE regexp_full_match(msg, 'Sucesso: [0-9]+ registros carregados') OR regexp_full_match(msg, '[0-9]+ registros deletados, [0-9]+ carregados')
)
SELECT c.feed_id, c.noArquivo, c.audited, count(s.feed_id) AS stored, c.audited = count(s.feed_id) AS matches
FROM counted c LEFT JOIN rate_store s ON s.feed_id = c.feed_id AND s.dtReferencia = c.d
GROUP BY c.feed_id, c.noArquivo, c.audited
