SELECT count_of_unique_transaction_types, count(*) AS account_count FROM {{account_array_summary}} GROUP BY ALL
