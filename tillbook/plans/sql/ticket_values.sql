-- uses: consolidate_lines
SELECT fecha, almacen, terminal, trx, sum(neto) + coalesce(sum(iva), 0) AS line_total
FROM consolidate_lines
GROUP BY ALL
