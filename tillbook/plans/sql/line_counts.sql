-- uses: detail_lines
SELECT fecha, almacen, terminal, trx, count(kind) AS line_count FROM detail_lines GROUP BY ALL
