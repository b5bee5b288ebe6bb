-- uses: consolidate_lines
SELECT
    line.* EXCLUDE (cantidad, precio, descuento, iva, neto, indicat3, gross, discount),
    left(prd_desc, 18) AS description
FROM consolidate_lines AS line
LEFT JOIN products ON upper(rtrim(prd_code, ' ')) = upper(rtrim(codigo, ' '))
