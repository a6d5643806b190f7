-- URLs rebuilt from the feed's base URL and compared with the logged one.
SELECT f.fetch_id, d.base_url || strftime(f.run_date, '%Y%m%d') || '.csv' AS built_url,
    (d.base_url || strftime(f.run_date, '%Y%m%d') || '.csv') = f.url AS same_url
FROM rate_fetches f LEFT JOIN rate_feeds d ON d.feed_id = f.feed_id
