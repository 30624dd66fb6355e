SELECT account_number,
       CAST(row_number() OVER (PARTITION BY account_number ORDER BY description DESC) AS INTEGER) AS place, description
FROM (SELECT DISTINCT account_number, description FROM account_activity WHERE description IS NOT NULL)
