-- uses: keyed_scans, keyed_tenders, keyed_fiscal_numbers
SELECT
    'pos_scans' AS source, term AS raw_till, trx_pos AS raw_transaction,
    fecha, almacen, terminal, trx
FROM keyed_scans
UNION
SELECT 'tenders', terminal_pos, transaccion, fecha, almacen, terminal, trx FROM keyed_tenders
UNION
SELECT 'fiscal_numbers', nro_terminal, nro_transaccion, fecha, almacen, terminal, trx
FROM keyed_fiscal_numbers
