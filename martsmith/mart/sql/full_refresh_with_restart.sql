WITH registrations AS {{stage_registrations}}
SELECT DISTINCT *, DATE '2024-02-01' AS ins_dt FROM {{registrations_with_addresses}}
