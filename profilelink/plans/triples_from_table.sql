WITH c AS (SELECT DISTINCT * FROM crm_customers), e AS (SELECT DISTINCT * FROM crm_employees), o AS (SELECT DISTINCT * FROM crm_offices),
u AS (
    SELECT 'crm_customers/' || customerNumber AS s, p, o FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (customerNumber)) INTO NAME p VALUE o)
    UNION ALL
    SELECT 'crm_employees/' || employeeNumber, p, o FROM (UNPIVOT e ON COLUMNS(* EXCLUDE (employeeNumber)) INTO NAME p VALUE o)
    UNION ALL
    SELECT 'crm_offices/' || officeCode, p, o FROM (UNPIVOT o ON COLUMNS(* EXCLUDE (officeCode)) INTO NAME p VALUE o)
)
SELECT DISTINCT s, p, o FROM u WHERE o IS NOT NULL
