-- uses: parsed_fiscal_numbers
SELECT
    prefijo, resolucion, range_start, range_end,
    count(DISTINCT number) AS used, max(number) AS highest, range_end - highest AS remaining,
    max(day) AS last_day,
    count(DISTINCT number) FILTER (day > today - 14) AS recent,
    remaining::DOUBLE * 14 / nullif(recent, 0) AS days_left
FROM (
    SELECT *, max(day) OVER () AS today
    FROM parsed_fiscal_numbers
    WHERE prefijo IS NOT NULL AND resolucion IS NOT NULL AND day IS NOT NULL
        AND number BETWEEN range_start AND range_end
)
GROUP BY prefijo, resolucion, range_start, range_end
