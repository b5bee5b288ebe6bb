SELECT
    envio_id,
    list_sort(list_filter([
        if(prefijo IS NULL, 'null:prefijo', NULL),
        if(numero IS NULL, 'null:numero', NULL),
        if(texto IS NULL, 'null:texto', NULL),
        if(fecha_pos IS NULL, 'null:fecha_pos', NULL),
        if(transaccion IS NULL, 'null:transaccion', NULL),
        if(terminal IS NULL, 'null:terminal', NULL),
        if(tienda_pos IS NULL, 'null:tienda_pos', NULL),
        if(formato = 'XML' AND estado IS NULL, 'null:estado', NULL),
        if(formato = 'XML' AND fecha_proceso IS NULL, 'null:fecha_proceso', NULL),
        if(length(rtrim(prefijo, ' ')) > 4, 'long:prefijo', NULL),
        if(length(rtrim(numero, ' ')) > 10, 'long:numero', NULL),
        if(length(rtrim(transaccion, ' ')) > 4, 'long:transaccion', NULL),
        if(length(rtrim(terminal, ' ')) > 4, 'long:terminal', NULL),
        if(length(rtrim(tienda_pos, ' ')) > 4, 'long:tienda_pos', NULL),
        if(formato = 'XML' AND estado NOT BETWEEN -32768 AND 32767, 'range:estado', NULL)
    ], lambda reason: reason IS NOT NULL)) AS reasons,
    count(id_transaccion) OVER (PARTITION BY formato, id_transaccion) > 1 AND formato IS NOT NULL
        AS repeated_id
FROM document_inbox
