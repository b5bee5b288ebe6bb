-- uses: consolidate_lines
SELECT
    left(fecha, 6) AS month,
    if(indicat3 IS NULL, 'unclassified', if(indicat3 LIKE '4%', 'mandate', 'own')) AS kind,
    coalesce(indicat3 LIKE '%9', false) AS vat_excluded,
    porcentaje,
    count(*) AS line_count,
    coalesce(sum(neto) FILTER (neto >= 0), 0) AS sales_base,
    coalesce(sum(iva) FILTER (neto >= 0), 0) AS sales_vat,
    coalesce(sum(neto) FILTER (neto < 0), 0) AS refund_base,
    coalesce(sum(iva) FILTER (neto < 0), 0) AS refund_vat,
    coalesce(sum(iva), 0) AS vat_due
FROM consolidate_lines
ANTI JOIN (FROM stores WHERE prefijo = 'SE') ON numero = right('000' || almacen, 3)
WHERE codigo IS DISTINCT FROM '108046853797'
GROUP BY ALL
