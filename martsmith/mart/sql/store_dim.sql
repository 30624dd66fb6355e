WITH seen AS (
    SELECT store_code, file_date AS day FROM receipt_deltas
    UNION ALL
    SELECT store_code, CAST(sync_time AS DATE) FROM transaction_sync
), markets AS (
    SELECT store_code, market FROM receipt_deltas GROUP BY store_code, market
    QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY count(*) DESC, market) = 1
)
SELECT CAST('0x' || md5(strlen(store_code) || ':' || store_code)[:15] AS BIGINT) AS store_key, store_code, market,
       min(day) AS first_seen_on, max(day) AS last_seen_on
FROM seen LEFT JOIN markets USING (store_code)
WHERE store_code IS NOT NULL
GROUP BY store_code, market
