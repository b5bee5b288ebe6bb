-- uses: payment_entries
SELECT * EXCLUDE (payment_no, due_date) FROM payment_entries
