WITH ids AS (
    SELECT *, translate(trim(consumer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM {{rows_per_consumer}}
    WHERE consumer_id IS NOT NULL
)
SELECT cp_rows > 0 AS in_registrations, addr_rows > 0 AS in_addresses, sb_rows > 0 AS in_transactions,
       ol_rows > 0 AS in_receipts, count(*) AS consumer_count,
       count(*) FILTER (cp_rows = 0 AND tidied IN (SELECT tidied FROM ids WHERE cp_rows > 0)) AS repairable_count
FROM ids
GROUP BY ALL
