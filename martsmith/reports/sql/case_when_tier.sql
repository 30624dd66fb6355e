SELECT company, tier, count(*) AS employee_count FROM {{employee_tiers}} GROUP BY company, tier
