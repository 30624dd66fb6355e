WITH erased AS (
    SELECT translate(trim(consumer_id, ' ' || chr(160)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS id
    FROM erasure_requests WHERE coalesce(requested_on <= DATE '2024-02-01', true) AND id <> ''
),
stored AS (
    SELECT 'SB' AS place, cust_id AS id, amount FROM transaction_sync
    UNION ALL SELECT 'OL', cust_id, amount FROM {{typed_receipt_lines}}
    UNION ALL SELECT 'CP', regis_cnsm_id, NULL FROM registration_extract
    UNION ALL SELECT 'ADDR', consumer_id, NULL FROM address_docs
    UNION ALL SELECT 'CHILD', regis_cnsm_id, NULL FROM registration_extract
              WHERE regis_cnsm_id IS NOT NULL AND child_id IS NOT NULL GROUP BY regis_cnsm_id, child_id
),
marked AS (
    SELECT *, coalesce(
        translate(trim(id, ' ' || chr(160)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN (FROM erased),
        false) AS is_erased
    FROM stored
)
SELECT if(is_erased, NULL, id) AS consumer_id,
       count(*) FILTER (place = 'SB') AS sb_rows, count(*) FILTER (place = 'OL') AS ol_rows,
       count(*) FILTER (place = 'CP') AS cp_rows, count(*) FILTER (place = 'ADDR') AS addr_rows,
       count(id) FILTER (place = 'CP') > 0 AND addr_rows > 0 AS registered,
       count(*) FILTER (place = 'CHILD') AS child_rows, sb_rows + ol_rows AS fact_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS fact_amount
FROM marked WHERE place IN ('SB', 'OL') OR NOT is_erased
GROUP BY 1
