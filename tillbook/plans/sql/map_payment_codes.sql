SELECT
    fecha_pos, almacen_pos, terminal, transaccion, medio_pago, valor,
    authority.codigo AS authority_code, authority.descripcion AS authority_name,
    tipovariedad IS NULL AS fallback
FROM tenders
LEFT JOIN tender_types ON tipovariedad = medio_pago
JOIN authority_codes AS authority ON codigo = if(tipovariedad IS NULL, 'ZZZ', codigo_dian)
