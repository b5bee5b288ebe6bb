SELECT
    *,
    if(regexp_full_match(consecutivo_fiscal, '[0-9]{1,18}'), consecutivo_fiscal, NULL)::BIGINT
        AS number,
    if(regexp_full_match(rango_ini, '[0-9]{1,18}'), rango_ini, NULL)::BIGINT AS range_start,
    if(regexp_full_match(rango_fin, '[0-9]{1,18}'), rango_fin, NULL)::BIGINT AS range_end,
    if(regexp_full_match(fecha_pos, '[0-9]{8}'), try_strptime(fecha_pos, '%Y%m%d'), NULL)::DATE
        AS day
FROM fiscal_numbers
