-- uses: document_allowances
SELECT fecha, almacen, terminal, trx, sum(amount) AS allowance_total
FROM document_allowances
GROUP BY ALL
