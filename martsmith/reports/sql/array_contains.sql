SELECT account_number, count(*) FILTER (description = 'Movies') > 0 AS went_to_movies
FROM account_activity
GROUP BY account_number
