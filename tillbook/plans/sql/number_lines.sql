-- uses: detail_lines
SELECT fecha, almacen, terminal, trx, line_no, codigo, description FROM detail_lines
