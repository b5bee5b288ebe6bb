-- uses: keyed_tenders
SELECT
    fecha, almacen, terminal, trx, medio_pago, valor,
    CASE
        WHEN medio_pago IN ('81', '82', '84') THEN 'expense'
        WHEN medio_pago = '83' THEN 'change'
        WHEN medio_pago IS NOT NULL THEN 'payment'
    END AS kind
FROM keyed_tenders
