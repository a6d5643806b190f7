-- Outcome of each day in a strict load, from its latest fetch and that file's lines.
WITH latest AS (
    SELECT * FROM rate_fetches QUALIFY row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
), counted AS (
    SELECT fetch_id, count(*) AS lines, count(*) FILTER (WHERE incomplete) AS incomplete, count(*) FILTER (WHERE refused) AS refused FROM {checked_lines} GROUP BY fetch_id
), days AS (
    SELECT f.feed_id, f.run_date, strftime(f.run_date, '%Y%m%d') || '.csv' AS file_name, f.fetch_id, f.status,
        CASE WHEN f.status = 404 THEN 'missing' WHEN f.status = 200 AND coalesce(refused, 0) = 0 THEN 'loaded' ELSE 'failed' END AS outcome,
        CASE WHEN f.status = 200 THEN coalesce(lines, 0) END AS lines, CASE WHEN f.status = 200 THEN coalesce(incomplete, 0) END AS incomplete,
        CASE WHEN f.status = 200 THEN coalesce(refused, 0) END AS refused
    FROM latest f LEFT JOIN counted USING (fetch_id)
)
SELECT d.*, CASE WHEN outcome = 'loaded' THEN (SELECT count(*) FROM rate_store s WHERE s.feed_id = d.feed_id AND s.dtReferencia = d.run_date) END AS deleted,
    CASE WHEN outcome = 'loaded' THEN lines - incomplete END AS loaded
FROM days d
