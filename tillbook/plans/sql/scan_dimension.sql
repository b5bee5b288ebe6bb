SELECT 'products' AS table_name, prd_code, prd_desc FROM products
UNION ALL BY NAME
SELECT 'stores' AS table_name, numero, prefijo FROM stores
UNION ALL BY NAME
SELECT 'tender_types' AS table_name, tipovariedad, descripcion, codigo_dian FROM tender_types
UNION ALL BY NAME
SELECT 'authority_codes' AS table_name, codigo, descripcion FROM authority_codes
UNION ALL BY NAME
SELECT 'customer_registry' AS table_name, cedula FROM customer_registry
UNION ALL BY NAME
SELECT 'new_customers' AS table_name, numero_documento FROM new_customers
