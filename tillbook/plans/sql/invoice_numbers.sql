-- uses: keyed_fiscal_numbers
SELECT
    fecha, almacen, terminal, trx,
    prefijo || right(consecutivo_fiscal, 7) AS invoice_id,
    prefijo AS scheme_id,
    format(
        'AUTORIZACION DE NUMERACION~DE FACTURACION No.{0}~RANGO {1}{2} - {1}{3}'
        || '~VIGENCIA: {4} HASTA {5}',
        resolucion, prefijo, right('00000' || rango_ini, 7), right('00000' || rango_fin, 7),
        fecha_ini, fecha_fin
    ) AS resolution_notes
FROM keyed_fiscal_numbers
