-- uses: ticket_headers, mandate_totals
SELECT
    fecha, almacen, terminal, trx, numero AS store_id,
    if(customer = '999999999999', '222222222222', customer) AS customer,
    issue_date, issue_time,
    if(gross > 0, '11', '10') AS customization_id,
    if(prefijo = 'SE', '2', '1') AS profile_id,
    '01' AS type_code,
    if(regexp_full_match(cuotas, ' *[0-9]* *'), '0' || trim(cuotas, ' '), NULL)::HUGEINT::VARCHAR
        AS instalments,
    '00:01:00-05:00' AS start_time, '23:59:59-05:00' AS end_time
FROM ticket_headers
JOIN mandate_totals USING (fecha, almacen, terminal, trx)
JOIN stores ON numero = right('000' || almacen, 3)
