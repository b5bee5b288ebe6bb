SELECT
    *,
    registry IS NOT NULL AS eligible,
    document || if(registry IS NULL, ': NO APTO F.E.', ': APTO F.E.') AS message
FROM (
    SELECT
        document,
        CASE
            WHEN document IN (SELECT cedula FROM customer_registry) THEN 'main'
            WHEN document IN (SELECT numero_documento FROM new_customers) THEN 'new'
        END AS registry
    FROM (SELECT DISTINCT ltrim(numero_cliente, '0') AS document FROM tenders)
)
