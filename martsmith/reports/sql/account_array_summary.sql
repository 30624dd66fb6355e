SELECT account_number, list_sort(kinds) AS unique_transaction_descriptions,
       list_reverse_sort(kinds) AS ordered_unique_transaction_descriptions,
       CAST(len(kinds) AS INTEGER) AS count_of_unique_transaction_types,
       list_contains(kinds, 'Movies') AS went_to_movies
FROM (SELECT account_number, list_distinct(list(description)) AS kinds FROM account_activity GROUP BY account_number)
