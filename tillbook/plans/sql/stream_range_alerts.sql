-- uses: parsed_fiscal_numbers
SELECT prefijo, resolucion, threshold, fecha_carga AS reached_at, number
FROM (SELECT *, unnest([80, 90, 100]) AS threshold FROM parsed_fiscal_numbers)
WHERE prefijo IS NOT NULL AND resolucion IS NOT NULL AND fecha_carga IS NOT NULL
    AND range_end >= range_start
    AND (number - range_start + 1)::HUGEINT * 100
        >= (range_end - range_start + 1)::HUGEINT * threshold
QUALIFY row_number() OVER (
    PARTITION BY prefijo, resolucion, threshold ORDER BY fecha_carga, number
) = 1
