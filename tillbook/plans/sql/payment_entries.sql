-- uses: keyed_tenders
SELECT
    fecha, almacen, terminal, trx,
    row_number() OVER (
        PARTITION BY fecha, almacen, terminal, trx ORDER BY medio_pago, descripcion NULLS FIRST
    ) AS payment_no,
    medio_pago AS payment_code, descripcion AS payment_name, sum(valor) AS amount,
    fecha[1:4] || '-' || fecha[5:6] || '-' || fecha[7:8] AS due_date
FROM keyed_tenders
JOIN tender_types ON tipovariedad = medio_pago
WHERE medio_pago NOT IN ('81', '82', '83', '84')
GROUP BY fecha, almacen, terminal, trx, medio_pago, descripcion
