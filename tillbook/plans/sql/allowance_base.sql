-- uses: own_totals, mandate_totals
SELECT fecha, almacen, terminal, trx, own.gross + mandate.gross AS allowance_base
FROM own_totals AS own
JOIN mandate_totals AS mandate USING (fecha, almacen, terminal, trx)
QUALIFY row_number() OVER (PARTITION BY fecha, almacen, terminal, trx ORDER BY own_class) = 1
