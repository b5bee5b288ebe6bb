-- uses: ticket_headers
SELECT DISTINCT fecha, almacen, terminal, trx, transaction_id FROM ticket_headers
