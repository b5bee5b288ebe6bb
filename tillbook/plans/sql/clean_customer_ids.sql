-- uses: keyed_tenders
SELECT
    fecha, almacen, terminal, trx, numero_cliente,
    regexp_replace(numero_cliente, '^0+', '') AS customer
FROM keyed_tenders
