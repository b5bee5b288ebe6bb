-- uses: consolidate_lines
SELECT
    * EXCLUDE (cantidad, precio, descuento, iva, neto, gross, discount),
    CASE WHEN indicat3 LIKE '4%' THEN 'mandate' WHEN indicat3 IS NOT NULL THEN 'own' END AS kind,
    coalesce(indicat3 LIKE '%9', false) AS vat_excluded,
    coalesce(codigo = '108046853797', false) AS is_bag
FROM consolidate_lines
