-- uses: consolidate_lines
SELECT * EXCLUDE (cantidad, iva, neto, indicat3) FROM consolidate_lines
