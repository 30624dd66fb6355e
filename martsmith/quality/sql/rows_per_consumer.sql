-- Each consumer id, null included, with its number of rows in each feed.
SELECT id AS consumer_id, count(*) FILTER (feed = 'SB') AS sb_rows, count(*) FILTER (feed = 'OL') AS ol_rows,
       count(*) FILTER (feed = 'CP') AS cp_rows, count(*) FILTER (feed = 'ADDR') AS addr_rows
FROM (
    SELECT 'SB' AS feed, cust_id AS id FROM transaction_sync
    UNION ALL SELECT 'OL', cust_id FROM receipt_deltas
    UNION ALL SELECT 'CP', regis_cnsm_id FROM registration_extract
    UNION ALL SELECT 'ADDR', consumer_id FROM address_docs
)
GROUP BY id
