WITH delivered AS (
    SELECT market, file_date, count(DISTINCT (file_name, line_no)) AS lines FROM receipt_deltas GROUP BY ALL
), expected AS (
    SELECT market,
           CAST(unnest(generate_series(min(file_date), (SELECT max(file_date) FROM delivered), INTERVAL 1 DAY)) AS DATE)
               AS file_date
    FROM delivered GROUP BY market
), missed AS (
    SELECT *, file_date - CAST(row_number() OVER (PARTITION BY market ORDER BY file_date) AS INTEGER) AS run
    FROM expected ANTI JOIN delivered USING (market, file_date)
), runs AS (
    SELECT market, min(file_date) AS first_missing, max(file_date) AS last_missing,
           CAST(count(*) AS INTEGER) AS missing_days
    FROM missed GROUP BY market, run
)
SELECT r.*, d.lines AS lines_after
FROM runs r LEFT JOIN delivered d ON d.market = r.market AND d.file_date = r.last_missing + 1
