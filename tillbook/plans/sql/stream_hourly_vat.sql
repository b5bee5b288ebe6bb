SELECT
    date_trunc('hour', fecha_hora) AS hour_start, almacen_pos, porcentaje, count(*) AS scans,
    coalesce(sum(round(neto, 2)) FILTER (codigo IS DISTINCT FROM '108046853797'), 0) AS base,
    coalesce(sum(round(iva, 2)) FILTER (codigo IS DISTINCT FROM '108046853797'), 0) AS vat,
    coalesce(sum(round(neto, 2)) FILTER (codigo = '108046853797'), 0) AS bag_levy
FROM pos_scans
WHERE fecha_hora IS NOT NULL AND almacen_pos IS NOT NULL
    AND (fecha_carga IS NULL OR fecha_carga <= fecha_hora + INTERVAL 24 HOUR)
GROUP BY ALL
