SELECT concat(txn_id, '|', strftime(create_time, '%Y-%m-%d %H:%M:%S.%f'), '|', amount, '|',
              '"' || replace(cust_id, '"', '""') || '"') AS record_text
FROM txn_fct
