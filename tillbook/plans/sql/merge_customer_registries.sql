SELECT
    document, coalesce(main_rows, 0) AS main_rows, coalesce(new_rows, 0) AS new_rows,
    if(main_rows IS NULL, 'inserted', 'kept') AS action
FROM (SELECT cedula AS document, count(*) AS main_rows FROM customer_registry GROUP BY ALL)
FULL JOIN (
    SELECT numero_documento AS document, count(*) AS new_rows FROM new_customers GROUP BY ALL
) USING (document)
WHERE document IS NOT NULL
