-- uses: document_allowances
SELECT * EXCLUDE (kind) FROM document_allowances WHERE kind = 'change'
