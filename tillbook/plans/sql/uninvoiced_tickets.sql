-- uses: identified_tenders, merge_customer_registries, ticket_takings
-- uses: keyed_fiscal_numbers, keyed_documents
SELECT
    fecha, almacen, terminal, trx, customer, tender_total AS amount,
    [fecha, almacen, terminal, trx] IN (
        SELECT [fecha, almacen, terminal, trx] FROM keyed_fiscal_numbers
    ) AS has_number,
    [fecha, almacen, terminal, trx] IN (
        SELECT [
            strftime(fecha_pos, '%Y%m%d'), tienda_pos,
            right('000' || terminal, 3), right('0000' || transaccion, 4)
        ]
        FROM document_changes
    ) AS had_document
FROM (
    SELECT fecha, almacen, terminal, trx, min(customer) AS customer
    FROM identified_tenders
    JOIN merge_customer_registries ON document = customer
    GROUP BY ALL
)
JOIN ticket_takings USING (fecha, almacen, terminal, trx)
ANTI JOIN keyed_documents USING (fecha, almacen, terminal, trx)
