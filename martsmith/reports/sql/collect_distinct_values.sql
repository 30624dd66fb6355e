SELECT account_number, CAST(to_json(list_sort(list_distinct(list(description)))) AS VARCHAR) AS descriptions
FROM account_activity
GROUP BY account_number
