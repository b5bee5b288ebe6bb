-- uses: parsed_fiscal_numbers
SELECT
    prefijo, resolucion, number + 1 AS gap_start, next - 1 AS gap_end, next - number - 1 AS missing
FROM (
    SELECT *, lead(number) OVER (PARTITION BY prefijo, resolucion ORDER BY number) AS next
    FROM parsed_fiscal_numbers
    WHERE prefijo IS NOT NULL AND resolucion IS NOT NULL AND number IS NOT NULL
)
WHERE next > number + 1
