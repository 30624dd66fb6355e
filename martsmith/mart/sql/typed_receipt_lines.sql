SELECT * REPLACE (
    CASE WHEN regexp_full_match(receipt_date, '\d{4}-\d\d-\d\d') AND receipt_date >= '0001'
         THEN TRY_CAST(receipt_date AS DATE) END AS receipt_date,
    CASE WHEN regexp_full_match(amount, '-?\d{1,10}([.]\d{1,2})?') THEN TRY_CAST(amount AS DECIMAL(12, 2)) END AS amount
)
FROM receipt_deltas
