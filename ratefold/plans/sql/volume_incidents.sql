-- Runs of snapshots without a valid one between them, with the valid one that follows.
WITH numbered AS (
    SELECT *, count(*) FILTER (verdict = 'valido') OVER (
        PARTITION BY source_id ORDER BY fetched_at, snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) - (verdict = 'valido')::INT AS earlier_valid
    FROM {validate_volume}
)
SELECT source_id,
    first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id,
    min(fetched_at) AS started_at,
    max(fetched_at) FILTER (verdict = 'valido') AS resolved_at,
    count(*) FILTER (verdict <> 'valido') AS snapshots,
    count(*) FILTER (verdict = 'error') AS errors,
    min(n) FILTER (verdict <> 'valido') AS lowest_n
FROM numbered
GROUP BY source_id, earlier_valid
HAVING count(*) FILTER (verdict <> 'valido') > 0
