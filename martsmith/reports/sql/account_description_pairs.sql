WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY description) AS accounts
    FROM (SELECT DISTINCT account_number, description FROM account_activity
          WHERE account_number IS NOT NULL AND description IS NOT NULL)
)
SELECT a.description AS description_a, b.description AS description_b, count(*) AS account_count,
       a.accounts AS count_a, b.accounts AS count_b,
       count(*) * (SELECT count(DISTINCT account_number) FROM holdings) / (a.accounts * b.accounts) AS lift
FROM holdings a JOIN holdings b ON b.account_number = a.account_number AND a.description < b.description
GROUP BY a.description, b.description, a.accounts, b.accounts
HAVING count(*) > 1
