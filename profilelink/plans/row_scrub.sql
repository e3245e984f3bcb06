SELECT DISTINCT customerNumber,
       replace(replace(replace(regexp_replace(replace(concat_ws(' ',
           coalesce(customerName, 'null'), coalesce(contactLastName, 'null'), coalesce(contactFirstName, 'null'),
           coalesce(phone, 'null'), coalesce(addressLine1, 'null'), coalesce(addressLine2, 'null'), coalesce(city, 'null'),
           coalesce(state, 'null'), coalesce(postalCode, 'null'), coalesce(country, 'null'),
           coalesce(salesRepEmployeeNumber, 'null'), coalesce(creditLimit, 'null')), ',', ' '), ' $', ''), ' null', ''), '/', ''), ' - ', ' ') AS text
FROM (SELECT DISTINCT * FROM crm_customers)
