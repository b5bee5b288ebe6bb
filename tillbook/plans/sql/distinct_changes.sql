SELECT DISTINCT * FROM document_changes
