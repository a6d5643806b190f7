-- Each source's verdict from its latest snapshot.
WITH v AS (
    SELECT snapshot_id, source_id, fetched_at, CASE WHEN (json_valid(body) AND json_type(body) = 'ARRAY') THEN CAST(json_array_length(body) AS BIGINT) END AS n
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS k FROM feed_snapshots) WHERE k = 1)
), j AS (SELECT snapshot_id, source_id, fetched_at, n,
    CASE WHEN n IS NULL THEN 'error' WHEN n >= 1000 THEN 'valido' ELSE 'nvalido' END AS verdict,
    CASE WHEN n IS NULL THEN NULL WHEN n >= 1000 THEN 'Quantidade OK' ELSE 'Quantidade não OK' END AS message
FROM v)
SELECT source_id, snapshot_id, n, verdict, message
FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY fetched_at DESC, snapshot_id DESC) AS r FROM j)
WHERE r = 1
