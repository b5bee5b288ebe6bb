-- uses: keyed_tenders
SELECT fecha, almacen, terminal, trx, medio_pago AS payment_code, descripcion AS payment_name, valor
FROM keyed_tenders
JOIN tender_types ON tipovariedad = medio_pago
