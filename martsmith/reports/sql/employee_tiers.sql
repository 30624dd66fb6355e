SELECT company, employee.firstname AS first_name,
       coalesce(MAP {'FamilyCo': 'Premium', 'OldCo': 'Legacy'}[company], 'Standard') AS tier
FROM employees
