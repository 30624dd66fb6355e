SELECT company, employee.firstname AS first_name, employee.lastname AS last_name, employee.email AS email FROM employees
