-- Dates, file name and URL per feed and calendar day up to 2025-12-31.
WITH cal AS (
    SELECT feed_id, base_url, CAST(d AS DATE) AS run_date
    FROM rate_feeds, generate_series(CAST(start_date AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY) AS g(d)
    WHERE start_date <= DATE '2025-12-31'
)
SELECT feed_id, run_date, strftime(run_date, '%Y-%m-%d') AS iso_date, strftime(run_date, '%Y%m%d') AS compact_date,
    strftime(run_date, '%Y%m%d') || '.csv' AS file_name, base_url || strftime(run_date, '%Y%m%d') || '.csv' AS url
FROM cal
