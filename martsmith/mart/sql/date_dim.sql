WITH years AS (SELECT DISTINCT year(txn_date) AS year FROM {{retail_txn_fact}} WHERE txn_date IS NOT NULL),
     days AS (SELECT unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS day
              FROM years)
SELECT CAST(day AS DATE) AS calendar_date, CAST(year(day) AS INTEGER) AS calendar_year,
       CAST(quarter(day) AS INTEGER) AS quarter_no, CAST(month(day) AS INTEGER) AS month_no,
       CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       CAST(isodow(day) AS INTEGER) AS iso_weekday, isodow(day) > 5 AS is_weekend
FROM days
