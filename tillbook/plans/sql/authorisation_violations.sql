-- uses: parsed_fiscal_numbers
WITH dated AS (
    SELECT
        *,
        if(fecha_ini SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(fecha_ini AS DATE), NULL) AS valid_from,
        if(fecha_fin SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(fecha_fin AS DATE), NULL) AS valid_to,
        number IS NULL OR range_start IS NULL OR range_end IS NULL AS no_number,
        day IS NULL OR valid_from IS NULL OR valid_to IS NULL AS no_date
    FROM parsed_fiscal_numbers
    WHERE fecha_pos || almacen_pos || nro_terminal || nro_transaccion IS NOT NULL
)
SELECT DISTINCT *
FROM (
    SELECT
        fecha_pos AS fecha, almacen_pos AS almacen,
        right('000' || nro_terminal, 3) AS terminal, right('0000' || nro_transaccion, 4) AS trx,
        prefijo, resolucion, consecutivo_fiscal,
        unnest([
            if(no_number, 'unreadable_number', if(number < range_start, 'below_range', NULL)),
            if(NOT no_number AND number > range_end, 'above_range', NULL),
            if(no_date, 'unreadable_date', if(day < valid_from, 'not_yet_valid', NULL)),
            if(NOT no_date AND day > valid_to, 'expired', NULL)
        ]) AS reason
    FROM dated
)
WHERE reason IS NOT NULL
