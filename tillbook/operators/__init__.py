"""DataFrame transformations used to build the invoices and the document tables."""
