SELECT target, 'DATAMART.' || target AS table_name, row_count, consumer_count
FROM (
    SELECT 'REGIS_DIM' AS target, count(*) AS row_count, count(DISTINCT cnsm_id) AS consumer_count
    FROM {{registration_dim}}
    UNION ALL SELECT 'CHILD_DIM', count(*), count(DISTINCT cnsm_id) FROM {{child_dim}}
    UNION ALL SELECT 'RTL_TXN_FCT', count(*), count(DISTINCT cust_id) FROM {{retail_txn_fact}}
)
