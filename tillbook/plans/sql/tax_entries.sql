-- uses: tax_by_rate
SELECT
    fecha, almacen, terminal, trx,
    'COP' AS taxableAmountCurrency, taxable_amount::VARCHAR AS taxableAmountValue,
    'COP' AS taxAmountCurrency, tax_amount::VARCHAR AS taxAmountValue,
    tax_scheme_id AS taxSchemeId, tax_scheme_name AS taxSchemeName, tax_percent AS taxPercent,
    '' AS baseUnitMeasureUnitCode, '' AS baseUnitMeasureValue,
    '' AS perUnitAmoutCurrencyCode, '' AS perUnitAmoutValue
FROM tax_by_rate
