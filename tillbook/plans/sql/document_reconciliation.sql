-- uses: invoice_numbers, keyed_documents
WITH fiscal AS (
    SELECT DISTINCT invoice_id, [fecha, almacen, terminal, trx] AS ticket
    FROM invoice_numbers
    WHERE invoice_id IS NOT NULL
), stored AS (
    SELECT
        prefijo || numero AS invoice_id, [fecha, almacen, terminal, trx] AS ticket, 'xml' AS format
    FROM keyed_documents
    UNION ALL
    SELECT
        prefijo || consecutivo,
        [
            strftime(fecha_pos, '%Y%m%d'), tienda_pos,
            right('000' || terminal, 3), right('0000' || transaccion, 4)
        ],
        'json'
    FROM json_documents
), counts AS (
    SELECT
        invoice_id,
        count(*) FILTER (format IS NULL) AS fiscal_tickets,
        count(*) FILTER (format = 'json') AS json_count,
        count(*) FILTER (format = 'xml') AS xml_count
    FROM (FROM fiscal UNION ALL BY NAME FROM stored)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN fiscal_tickets = 0 THEN 'no_fiscal'
        WHEN json_count = 0 AND xml_count = 0 THEN 'no_document'
        WHEN invoice_id IN (
            SELECT invoice_id FROM stored ANTI JOIN fiscal USING (invoice_id, ticket)
        ) THEN 'wrong_ticket'
        WHEN greatest(fiscal_tickets, json_count, xml_count) > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM counts
