-- uses: detail_lines
SELECT
    fecha, almacen, terminal, trx, line_no::VARCHAR AS line_id,
    if(kind = 'own', neto, if(is_bag, 0, round(neto)))::DECIMAL(38, 2)::VARCHAR AS taxable_amount,
    if(kind = 'own', iva, if(is_bag, neto, round(iva)))::DECIMAL(38, 2)::VARCHAR AS tax_amount,
    round(porcentaje)::DECIMAL(38, 2)::VARCHAR AS tax_percent,
    if(is_bag, '22', '01') AS tax_scheme_id,
    if(is_bag, 'INC Bolsas', 'IVA') AS tax_scheme_name,
    if(is_bag, '94', '') AS unit_code,
    if(is_bag, round(cantidad, 2)::VARCHAR, '') AS unit_count,
    if(is_bag, 'COP', '') AS unit_currency,
    if(is_bag, round(precio, 2)::VARCHAR, '') AS per_unit_amount
FROM detail_lines
WHERE kind IS NOT NULL
