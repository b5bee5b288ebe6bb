WITH used AS (
    SELECT 'products' AS list_name, upper(rtrim(codigo, ' ')) AS code, fecha_pos FROM pos_scans
    UNION ALL SELECT 'stores', right('000' || almacen_pos, 3), fecha_pos FROM tenders
    UNION ALL SELECT 'tender_types', medio_pago, fecha_pos FROM tenders
), listed AS (
    SELECT 'products' AS list_name, upper(rtrim(prd_code, ' ')) AS code FROM products
    UNION ALL SELECT 'stores', numero FROM stores
    UNION ALL SELECT 'tender_types', tipovariedad FROM tender_types
)
SELECT
    list_name, code, if(listings IS NULL, 'missing', 'repeated') AS problem,
    coalesce(listings, 0) AS matches, count(*) AS uses,
    min(fecha_pos) AS first_fecha, max(fecha_pos) AS last_fecha
FROM used
LEFT JOIN (SELECT *, count(*) AS listings FROM listed GROUP BY ALL) USING (list_name, code)
WHERE code IS NOT NULL AND listings IS DISTINCT FROM 1
GROUP BY ALL
