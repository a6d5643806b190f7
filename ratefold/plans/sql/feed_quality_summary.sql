-- Days, files and lines counted apart, then joined per feed and month.
WITH files AS (
    SELECT f.feed_id, date_trunc('month', f.run_date)::DATE AS month, f.fetch_id IN (SELECT fetch_id FROM {late_files}) AS late,
        coalesce(bool_or(refused), false) AS rejected, count(l.fetch_id) AS lines, count(*) FILTER (WHERE incomplete) AS incomplete
    FROM rate_fetches f LEFT JOIN {checked_lines} l USING (fetch_id) WHERE f.status = 200 GROUP BY f.feed_id, f.run_date, f.fetch_id
), per_month AS (
    SELECT feed_id, month, count(*) AS files, avg(late::INT) AS late_share, avg(rejected::INT) AS rejected_share, sum(lines)::BIGINT AS lines,
        sum(incomplete) / nullif(sum(lines), 0) AS incomplete_share
    FROM files GROUP BY ALL
), days AS (
    SELECT f.feed_id, date_trunc('month', f.run_date)::DATE AS month, count(*) AS days, avg((s.run_date IS NOT NULL)::INT) AS found_share
    FROM (SELECT DISTINCT feed_id, run_date FROM rate_fetches) f LEFT JOIN {skip_missing} s ON s.feed_id = f.feed_id AND s.run_date = f.run_date GROUP BY ALL
)
SELECT feed_id, month, days, found_share, coalesce(files, 0) AS files, late_share, rejected_share, coalesce(lines, 0) AS lines, incomplete_share
FROM days LEFT JOIN per_month USING (feed_id, month)
