-- uses: invoice_numbers
SELECT fecha, almacen, terminal, trx, resolution_notes FROM invoice_numbers
