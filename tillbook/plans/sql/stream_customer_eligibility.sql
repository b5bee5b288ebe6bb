-- uses: identified_tenders, customer_eligibility
SELECT DISTINCT fecha, almacen, terminal, trx, document, eligible, message
FROM identified_tenders
JOIN customer_eligibility ON document = customer
