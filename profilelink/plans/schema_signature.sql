SELECT DISTINCT 'crm_employees_' || employeeNumber AS entity, 'crm_employees' AS source_table,
       'lastName firstName extension email officeCode reportsTo jobTitle' AS attributes FROM crm_employees
UNION
SELECT DISTINCT 'crm_customers_' || customerNumber, 'crm_customers',
       'customerName contactLastName contactFirstName phone addressLine1 addressLine2 city state postalCode country salesRepEmployeeNumber creditLimit' FROM crm_customers
UNION
SELECT DISTINCT 'crm_offices_' || officeCode, 'crm_offices',
       'city phone addressLine1 addressLine2 state country postalCode territory' FROM crm_offices
UNION
SELECT DISTINCT 'crm_order_lines_' || orderNumber, 'crm_order_lines',
       'productCode quantityOrdered priceEach orderLineNumber' FROM crm_order_lines
