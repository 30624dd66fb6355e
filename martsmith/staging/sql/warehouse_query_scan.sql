SELECT txn_id, create_time, amount, cust_id FROM txn_fct
