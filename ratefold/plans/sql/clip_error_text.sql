-- Audit text of failed fetches, clipped to 200 characters.
SELECT fetch_id, substr('Erro ao carregar: ' || error, 1, 200) AS dsObservacao FROM rate_fetches WHERE error IS NOT NULL
