WITH registrations AS (FROM registration_extract)
FROM {{registrations_with_addresses}}
