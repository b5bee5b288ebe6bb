SELECT
    [fecha_pos, almacen_pos, right('000' || terminal, 3), right('0000' || transaccion, 4)]
        AS ticket,
    [
        fecha_venta, almacen_venta, right('000' || terminal_venta, 3),
        right('0000' || transaccion_venta, 4)
    ] AS sale
FROM refund_links
QUALIFY enlace_id = max(enlace_id) OVER (PARTITION BY ticket)
