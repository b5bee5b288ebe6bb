-- uses: consolidate_lines
SELECT
    * EXCLUDE (cantidad, precio, descuento, iva, neto, indicat3, gross, discount),
    round(COLUMNS('^(cantidad|precio|descuento|iva|neto)$'), 2)::VARCHAR
FROM consolidate_lines
