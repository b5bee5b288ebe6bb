-- uses: monetary_totals, invoice_lines, line_taxes, tax_by_rate
WITH tickets AS (
    SELECT *
    FROM (
        FROM monetary_totals QUALIFY count(*) OVER (PARTITION BY fecha, almacen, terminal, trx) = 1
    )
    LEFT JOIN (
        SELECT fecha, almacen, terminal, trx, sum(line_amount::DECIMAL(18, 2)) AS of_lines
        FROM invoice_lines GROUP BY ALL
    ) USING (fecha, almacen, terminal, trx)
    LEFT JOIN (
        SELECT fecha, almacen, terminal, trx, sum(tax_amount::DECIMAL(18, 2)) AS of_line_taxes
        FROM line_taxes WHERE tax_scheme_id = '01' GROUP BY ALL
    ) USING (fecha, almacen, terminal, trx)
    LEFT JOIN (
        SELECT fecha, almacen, terminal, trx, sum(tax_amount) AS of_rates
        FROM tax_by_rate GROUP BY ALL
    ) USING (fecha, almacen, terminal, trx)
)
SELECT *, stated - computed AS difference
FROM (
    SELECT
        fecha, almacen, terminal, trx,
        unnest(['line_sum', 'line_vat', 'tax_inclusive', 'payable']) AS rule,
        unnest([line_extension, tax_amount, tax_inclusive, payable_amount]) AS stated,
        unnest([
            coalesce(of_lines, 0), coalesce(of_line_taxes, 0),
            line_extension + coalesce(of_rates, 0), tax_inclusive - allowance_total
        ]) AS computed
    FROM tickets
)
WHERE abs(stated - computed) > 0.01
