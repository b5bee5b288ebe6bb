-- uses: current_documents
SELECT
    strftime(fecha_pos, '%Y%m%d') AS fecha, tienda_pos AS almacen,
    right('000' || terminal, 3) AS terminal, right('0000' || transaccion, 4) AS trx,
    * EXCLUDE (terminal)
FROM current_documents
