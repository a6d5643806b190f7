-- ISO date of each distinct file name's compact date.
SELECT file_name, substr(file_name, 1, 8) AS compact,
    CASE WHEN regexp_full_match(substr(file_name, 1, 8), '[0-9]{8}')
         THEN strftime(try_strptime(substr(file_name, 1, 8), '%Y%m%d'), '%Y-%m-%d') END AS iso_date
FROM (SELECT DISTINCT file_name FROM rate_fetches)
