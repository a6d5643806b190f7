-- What each found file quotes for its own run date; of several lines for a currency the last counts.
SELECT q.*, f.run_date, f.fetched_at FROM {clean_quotes} q JOIN rate_fetches f USING (fetch_id)
WHERE q.dtReferencia = f.run_date
QUALIFY row_number() OVER (PARTITION BY fetch_id, coMoeda ORDER BY line_no DESC) = 1
