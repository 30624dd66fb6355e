SELECT DISTINCT *, DATE '2024-02-01' AS ins_dt FROM {{inner_equi_join}}
