SELECT source_feed, if(registered, cust_id, NULL) AS cnsm_id, count(*) AS fact_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_total
FROM {{retail_txn_fact}} GROUP BY 1, 2
