-- uses: detail_lines
SELECT
    fecha, almacen, terminal, trx, porcentaje,
    sum(if(is_bag, 0, neto)) AS taxable_amount,
    sum(if(is_bag, neto, iva)) AS tax_amount,
    porcentaje::VARCHAR AS tax_percent, '01' AS tax_scheme_id, 'IVA' AS tax_scheme_name
FROM detail_lines
GROUP BY ALL
