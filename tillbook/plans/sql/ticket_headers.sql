-- uses: keyed_tenders
SELECT
    fecha, almacen, terminal, trx, fecha_hora,
    ltrim(numero_cliente, '0') AS customer,
    hora_pos[1:2] || ':' || hora_pos[3:4] || ':00-05:00' AS issue_time,
    fecha[1:4] || '-' || fecha[5:6] || '-' || fecha[7:8] AS issue_date,
    right(fecha, 6) || terminal || trx || almacen AS transaction_id,
    round(sum(valor)) AS total,
    round(sum(if(medio_pago IN ('81', '82', '84'), valor, 0))) AS expense_discount,
    round(sum(if(medio_pago = '83', valor, 0))) AS change_adjustment,
    max(cuotas) AS cuotas
FROM keyed_tenders
GROUP BY ALL
