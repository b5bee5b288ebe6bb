-- uses: invoice_lines
SELECT * FROM invoice_lines WHERE scheme_id = '1'
