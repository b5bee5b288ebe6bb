-- uses: payment_entries
SELECT fecha, almacen, terminal, trx, payment_code, payment_name, payment_no FROM payment_entries
