"""Payment code and customer eligibility lookups, as batch plans and SQL routines."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.headers import customer_number
from tillbook.jobs import extracts
from tillbook.operators import lookups
from tillbook.operators.sketches import probe_bloom_filter
from tillbook.plans.common import open_output, read_registry, read_tables
from tillbook.plans.invoicing import EXAMPLE_TICKET
from tillbook.reports import typos
from tillbook.routines import register_sql
from tillbook.sources.schemas import TICKET_COLUMNS
from tillbook.sources.tables import read_table

ROUTINE_RESULTS_SQL = """
    SELECT 'payment_code' AS routine, asked.medio_pago AS argument, answer.authority_code AS result
    FROM (SELECT DISTINCT medio_pago FROM tenders) AS asked
    JOIN LATERAL payment_code(asked.medio_pago) AS answer
    UNION ALL
    SELECT 'eligibility', answer.document, answer.message
    FROM (SELECT DISTINCT TRIM(LEADING '0' FROM numero_cliente) AS number FROM tenders) AS asked
    JOIN LATERAL eligibility(asked.number) AS answer
    UNION ALL
    SELECT 'invoice', concat_ws('/', :date, :store, :till, :transaction), invoice_id
    FROM invoice(:date, :store, :till, :transaction)
"""


def _read_tender_customer_numbers(spark: SparkSession, folder: str) -> DataFrame:
    tenders = read_table(spark, folder, "tenders")
    return tenders.select(customer_number(F.col).alias("document")).distinct()


def map_payment_codes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each tender to the tax authority's payment means code and name."""
    tenders, *lookup_tables = read_tables(
        spark, folder, "tenders", "tender_types", "authority_codes"
    )
    tender_entries = tenders.select(*TICKET_COLUMNS["tenders"], "medio_pago", "valor")
    return lookups.map_payment_codes(tender_entries, *lookup_tables, rules=rules)


def customer_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Check each customer number in the tenders for electronic invoice eligibility."""
    customer_numbers = _read_tender_customer_numbers(spark, folder)
    return lookups.customer_eligibility(customer_numbers, read_registry(spark, folder))


def sql_entry_points(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the SQL routines for each payment code and customer in use, and the example ticket."""
    register_sql(spark, folder, rules)
    return spark.sql(ROUTINE_RESULTS_SQL, args=asdict(EXAMPLE_TICKET))


def merge_customer_registries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the main registry with newly enrolled customers and write the result."""
    registry = read_registry(spark, folder)
    return extracts.merge_customer_registries(registry, open_output(spark, output))


def registry_membership_filter(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the tills' offline Bloom filter and probe it with the tenders' customer numbers."""
    bloom_filter = extracts.write_registry_filter(
        read_registry(spark, folder), open_output(spark, output)
    )
    return probe_bloom_filter(
        _read_tender_customer_numbers(spark, folder).dropna(), bloom_filter
    )


def customer_number_near_matches(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find registered customer numbers that differ from a rejected number by a single typo."""
    tenders = read_table(spark, folder, "tenders")
    return typos.find_customer_number_near_matches(
        tenders, read_registry(spark, folder), rules
    )
