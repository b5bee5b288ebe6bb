-- uses: consolidate_lines
SELECT
    fecha, almacen, terminal, trx,
    row_number() OVER (
        PARTITION BY fecha, almacen, terminal, trx
        ORDER BY
            codigo NULLS FIRST, remision NULLS FIRST, fecha_hora NULLS FIRST, rec1 NULLS FIRST,
            family NULLS FIRST, hora_pos NULLS FIRST, porcentaje NULLS FIRST, desc_iva NULLS FIRST,
            left(prd_desc, 18) NULLS FIRST
    ) AS line_no,
    codigo,
    left(prd_desc, 18) AS description,
    indicat3,
    CASE WHEN indicat3 LIKE '4%' THEN 'mandate' WHEN indicat3 IS NOT NULL THEN 'own' END AS kind,
    coalesce(indicat3 LIKE '%9', false) AS vat_excluded,
    coalesce(codigo = '108046853797', false) AS is_bag,
    porcentaje, cantidad, precio, descuento, iva, neto, gross, discount
FROM consolidate_lines
LEFT JOIN products ON upper(rtrim(prd_code, ' ')) = upper(rtrim(codigo, ' '))
