SELECT
    fecha_pos AS fecha, almacen_pos AS almacen,
    right('000' || nro_terminal, 3) AS terminal, right('0000' || nro_transaccion, 4) AS trx,
    *
FROM fiscal_numbers
WHERE fecha_pos || almacen_pos || nro_terminal || nro_transaccion IS NOT NULL
