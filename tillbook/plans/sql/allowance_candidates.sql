-- uses: allowance_base, classify_tenders
SELECT fecha, almacen, terminal, trx, kind, valor
FROM classify_tenders
JOIN allowance_base USING (fecha, almacen, terminal, trx)
WHERE kind <> 'payment'
UNION
SELECT fecha, almacen, terminal, trx, unnest(['expense', 'change']), 0 FROM allowance_base
