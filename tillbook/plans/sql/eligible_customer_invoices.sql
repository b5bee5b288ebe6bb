-- uses: issue_invoices, least_authority_codes, merge_customer_registries
WITH means AS (
    SELECT
        fecha, almacen, terminal, trx,
        list(authority_code ORDER BY payment_no) AS codes,
        count(authority_code) = count(*) AS all_known
    FROM payment_entries
    LEFT JOIN least_authority_codes ON code = payment_code
    GROUP BY ALL
)
SELECT
    fecha, almacen, terminal, trx, invoice_id, customer, payable_amount,
    coalesce(codes, []) AS payment_means,
    invoice_id IS NOT NULL AND payable_amount IS NOT NULL AND all_known IS TRUE AS sendable
FROM issue_invoices
JOIN merge_customer_registries ON document = customer
LEFT JOIN means USING (fecha, almacen, terminal, trx)
WHERE customer NOT IN ('', '222222222222')
