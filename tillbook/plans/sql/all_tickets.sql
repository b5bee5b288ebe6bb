-- uses: keyed_scans, keyed_tenders, keyed_fiscal_numbers
SELECT fecha, almacen, terminal, trx FROM keyed_scans
UNION SELECT fecha, almacen, terminal, trx FROM keyed_tenders
UNION SELECT fecha, almacen, terminal, trx FROM keyed_fiscal_numbers
