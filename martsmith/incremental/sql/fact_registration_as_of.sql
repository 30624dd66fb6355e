WITH commonest AS (
    FROM (SELECT regis_cnsm_id, regis_lty_id, regis_channel, regis_gender, regis_city, count(*) AS uses
          FROM registration_extract GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY regis_cnsm_id
        ORDER BY uses DESC, regis_lty_id DESC NULLS LAST, regis_channel DESC NULLS LAST, regis_gender DESC NULLS LAST,
                 regis_city DESC NULLS LAST
    ) = 1
), lines AS (
    FROM registration_updates
    UNION ALL BY NAME
    SELECT * EXCLUDE (uses), '' AS file_name, 0 AS line_no, DATE '2023-11-01' AS file_date FROM commonest
), history AS (
    WITH registration_updates AS (FROM lines) FROM {{registration_history}}
)
SELECT app_transaction_id, cust_id, txn_date, version_no, lty_id, regis_channel, regis_gender, regis_city
FROM (SELECT *, CAST(create_time AS DATE) AS txn_date FROM transaction_sync)
LEFT JOIN history ON cnsm_id = cust_id AND valid_from <= txn_date AND txn_date < coalesce(valid_to, DATE 'infinity')
