-- uses: monetary_totals, invoice_numbers
SELECT
    monetary_totals.*, invoice_id, scheme_id, resolution_notes,
    if(prefijo = 'SE', '2', '1') AS profile_id
FROM monetary_totals
JOIN invoice_numbers USING (fecha, almacen, terminal, trx)
JOIN stores ON numero = right('000' || almacen, 3)
