-- uses: customer_eligibility, issue_invoices
SELECT 'payment_code' AS routine, medio_pago AS argument, codigo AS result
FROM (SELECT DISTINCT medio_pago FROM tenders)
LEFT JOIN tender_types ON tipovariedad = medio_pago
JOIN authority_codes ON codigo = if(tipovariedad IS NULL, 'ZZZ', codigo_dian)
UNION ALL
SELECT 'eligibility', document, message FROM customer_eligibility
UNION ALL
SELECT 'invoice', '20230209/01/1/11', invoice_id
FROM issue_invoices
WHERE fecha = '20230209' AND almacen = '01' AND terminal = '001' AND trx = '0011'
