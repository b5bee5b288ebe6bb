-- uses: all_tickets, totals_in_context
WITH found AS (
    SELECT *, 'no_tenders' AS reason
    FROM all_tickets ANTI JOIN keyed_tenders USING (fecha, almacen, terminal, trx)
    UNION SELECT *, 'no_fiscal'
    FROM all_tickets ANTI JOIN keyed_fiscal_numbers USING (fecha, almacen, terminal, trx)
    UNION SELECT *, 'no_store'
    FROM all_tickets ANTI JOIN stores ON numero = right('000' || almacen, 3)
    UNION SELECT *, 'no_own_lines'
    FROM all_tickets ANTI JOIN own_totals USING (fecha, almacen, terminal, trx)
    UNION SELECT fecha, almacen, terminal, trx, 'unclassified_line'
    FROM detail_lines WHERE kind IS NULL
    UNION SELECT fecha, almacen, terminal, trx, 'multiple_invoices'
    FROM totals_in_context GROUP BY ALL HAVING count(*) > 1
    UNION SELECT fecha, almacen, terminal, trx, 'wide_amount'
    FROM detail_lines WHERE kind IS NOT NULL GROUP BY ALL
    HAVING greatest(max(gross), sum(gross)) >= 10000000 OR least(min(gross), sum(gross)) <= -1000000
    UNION SELECT fecha, almacen, terminal, trx, 'zero_gross'
    FROM detail_lines WHERE kind IS NOT NULL AND gross = 0
    UNION SELECT fecha, almacen, terminal, trx, 'zero_gross'
    FROM allowance_base JOIN keyed_tenders USING (fecha, almacen, terminal, trx)
    WHERE allowance_base = 0 AND medio_pago IN ('81', '82', '83', '84')
    UNION SELECT fecha, almacen, terminal, trx, 'bad_code'
    FROM keyed_tenders WHERE NOT regexp_full_match(medio_pago, ' *[0-9]* *')
    UNION SELECT fecha, almacen, terminal, trx, 'bad_code'
    FROM ticket_headers WHERE NOT regexp_full_match(cuotas, ' *[0-9]* *')
    UNION SELECT fecha, almacen, terminal, trx, 'bad_code'
    FROM detail_lines WHERE regexp_matches(left(indicat3, 1) || right(indicat3, 1), '[^0-9 ]')
    UNION SELECT fecha, almacen, terminal, trx, 'wide_terminal'
    FROM keyed_tenders WHERE length(ltrim(terminal_pos, '0')) > 3
    UNION SELECT fecha, almacen, terminal, trx, 'wide_terminal'
    FROM keyed_fiscal_numbers WHERE length(ltrim(nro_terminal, '0')) > 3
)
SELECT *, reason IN ('zero_gross', 'bad_code', 'wide_terminal') AS withheld FROM found
