"""Registers the source tables and the three per-request routines with Spark SQL.

    SELECT * FROM payment_code('41');
    SELECT * FROM eligibility('12345678');
    SELECT * FROM eligibility('12345678', '01', '7');  -- store and till are ignored
    SELECT * FROM invoice('20230209', '01', '1', '11');
    SELECT t.valor, p.* FROM tenders t, LATERAL payment_code(t.medio_pago) p;

The routines are SQL table functions that Spark inlines into the calling query, so arguments are
pushed down as scan filters and lateral calls are planned as joins.
"""

from pyspark.sql import SparkSession

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TILL_WIDTH, TRANSACTION_WIDTH
from tillbook.operators.invoices import invoices_with_documents
from tillbook.operators.lookups import (
    ELIGIBLE_TEXT,
    NOT_ELIGIBLE_TEXT,
    merge_registries,
    build_payment_code_lookup,
)
from tillbook.operators.tickets import assemble_tickets
from tillbook.sources.files import Folder
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import PointOfSale, read_table

PAYMENT_CODE_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION payment_code(code STRING) RETURNS TABLE RETURN
    SELECT matches.authority_code, matches.authority_name
    FROM (SELECT code AS asked) AS request
    LEFT JOIN (SELECT DISTINCT tipovariedad FROM tender_types) AS listed
        ON listed.tipovariedad = request.asked
    JOIN payment_code_matches AS matches ON matches.listed_code <=> listed.tipovariedad
"""

ELIGIBILITY_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION eligibility(
        customer STRING, store STRING DEFAULT NULL, till STRING DEFAULT NULL
    ) RETURNS TABLE RETURN
    SELECT
        request.asked AS document,
        registered.document IS NOT NULL AS eligible,
        request.asked
            || IF(registered.document IS NULL, '{NOT_ELIGIBLE_TEXT}', '{ELIGIBLE_TEXT}') AS message
    FROM (SELECT customer AS asked) AS request
    LEFT JOIN registered_customers AS registered ON registered.document = request.asked
"""

INVOICE_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION invoice(
        business_date STRING DEFAULT NULL,
        store STRING DEFAULT NULL,
        till STRING DEFAULT NULL,
        transaction_no STRING DEFAULT NULL
    ) RETURNS TABLE RETURN
    SELECT * FROM invoices
    WHERE (business_date IS NULL OR fecha = business_date)
      AND (store IS NULL OR almacen = store)
      AND (till IS NULL OR terminal = right(repeat('0', {TILL_WIDTH}) || till, {TILL_WIDTH}))
      AND (
          transaction_no IS NULL
          OR trx = right(repeat('0', {TRANSACTION_WIDTH}) || transaction_no, {TRANSACTION_WIDTH})
      )
"""


def register_sql(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    sales: PointOfSale | None = None,
) -> None:
    """Create or replace temp views for the folder's tables and the SQL functions that use them.

    ``invoice`` reads from ``sales`` if provided, e.g. landed data from ``read_sales``.
    """
    existing_names = [
        name for name in SCHEMAS if Folder(spark, folder).exists(f"{name}.parquet")
    ]
    tables = {name: read_table(spark, folder, name) for name in existing_names}
    # Measuring would eagerly scan the full history. Without it, large tickets are split in slices.
    tickets = assemble_tickets(
        sales or PointOfSale.read(spark, folder), rules, measure=False
    )
    derived_views = {
        "payment_code_matches": build_payment_code_lookup(
            tables["tender_types"], tables["authority_codes"], rules
        ),
        "registered_customers": merge_registries(
            tables["customer_registry"], tables["new_customers"]
        ),
        "invoices": invoices_with_documents(tickets, rules),
    }
    for name, df in (tables | derived_views).items():
        df.createOrReplaceTempView(name)
    for ddl in (PAYMENT_CODE_DDL, ELIGIBILITY_DDL, INVOICE_DDL):
        spark.sql(ddl)
