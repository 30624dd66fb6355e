SELECT c_mktsegment AS segment, CAST(year(o_orderdate) AS INTEGER) AS order_year, count(*) AS order_count,
       count(DISTINCT c_custkey) AS customer_count, DATE '2024-02-01' AS ins_dt
FROM orders JOIN customer ON c_custkey = o_custkey
GROUP BY segment, order_year
