-- Whether each snapshot body is a JSON array, and its length.
SELECT snapshot_id, CASE WHEN body IS NULL THEN NULL ELSE coalesce((json_valid(body) AND json_type(body) = 'ARRAY'), false) END AS is_array,
    CASE WHEN (json_valid(body) AND json_type(body) = 'ARRAY') THEN CAST(json_array_length(body) AS BIGINT) END AS n
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS k FROM feed_snapshots) WHERE k = 1)
