-- uses: keyed_tenders
SELECT *, ltrim(numero_cliente, '0') AS customer
FROM keyed_tenders
WHERE ltrim(numero_cliente, '0') NOT IN ('', '999999999999')
