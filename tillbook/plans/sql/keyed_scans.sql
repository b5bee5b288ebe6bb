SELECT
    fecha_pos AS fecha, almacen_pos AS almacen,
    right('000' || term, 3) AS terminal, right('0000' || trx, 4) AS trx,
    * RENAME (trx AS trx_pos)
FROM pos_scans
WHERE fecha_pos || almacen_pos || term || trx IS NOT NULL
