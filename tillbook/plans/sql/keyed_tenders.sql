SELECT
    fecha_pos AS fecha, almacen_pos AS almacen,
    right('000' || terminal, 3) AS terminal, right('0000' || transaccion, 4) AS trx,
    * RENAME (terminal AS terminal_pos)
FROM tenders
WHERE fecha_pos || almacen_pos || terminal || transaccion IS NOT NULL
