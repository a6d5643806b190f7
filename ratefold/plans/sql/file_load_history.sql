-- Runs, last message and done flag per audited file.
SELECT feed_id, noArquivo, count(*) AS runs,
    arg_max(dsObservacao, (dtExecucao, coControleExecucao)) AS last_message,
    bool_or((dsObservacao LIKE 'Sucesso: %' OR dsObservacao = 'Arquivo não encontrado no Banco Central' OR regexp_full_match(dsObservacao, '[0-9]+ registros deletados, [0-9]+ carregados'))) AS done
FROM load_audit WHERE noArquivo IS NOT NULL GROUP BY feed_id, noArquivo
