"""Input and output helpers shared across plans."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY
from tillbook.jobs.land import read_landed_feeds
from tillbook.operators import lines
from tillbook.operators.lookups import merge_registries
from tillbook.operators.skew import Groups, repartition_unless_skewed
from tillbook.operators.tickets import assemble_tickets
from tillbook.sources.output import OutputFolder
from tillbook.sources.remote import read_remote_sales, remote_tables
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import PointOfSale, check_schema, read_scans, read_table


def open_output(spark: SparkSession, path: str | None) -> OutputFolder:
    """Open the output folder at ``path``, defaulting to a new folder on shared storage."""
    return OutputFolder(spark, path or new_scratch_path(spark, "output"))


def read_partitioned_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Read all scans, partitioned for grouping by line and then by ticket."""
    return repartition_unless_skewed(
        read_scans(spark, folder), TICKET_KEY, lines.LINE_KEY
    )


def read_consolidated_lines(
    spark: SparkSession, folder: str, ticket_stats: Groups | None = None
) -> DataFrame:
    """Read all scans and consolidate them into lines, reusing ``ticket_stats`` if provided."""
    return lines.merge_scans(
        read_scans(spark, folder), lines.consolidate_lines, ticket_stats
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product catalogue, pruned for joining to the scanned lines."""
    return lines.prune_catalogue(*read_tables(spark, folder, "products", "pos_scans"))


def read_sold_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read all scans as enriched, classified lines, excluding voided lines."""
    merge_fn = partial(
        lines.sold_lines, products=read_catalogue(spark, folder), rules=rules
    )
    return lines.merge_scans(read_scans(spark, folder), merge_fn)


def read_scanned_lines(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the same lines as ``read_sold_lines``, plus voided lines."""
    merge_fn = partial(
        lines.scanned_lines, products=read_catalogue(spark, folder), rules=rules
    )
    return lines.merge_scans(read_scans(spark, folder), merge_fn)


def read_sales(
    spark: SparkSession,
    folder: str,
    landed: str | None = None,
    url: str | None = None,
    settings: Mapping[str, str] | None = None,
    date: str | Sequence[str] | None = None,
    store: str | None = None,
) -> PointOfSale:
    """Read sales from the source folder, the ``landed`` feeds folder or the database at ``url``.

    ``settings`` is passed to ``remote_tables``. ``date`` (one or several) and ``store`` are
    best-effort pushdown filters, so rows for other dates or stores may still be returned.
    """
    if landed and url:
        raise ValueError("give a landed folder or a database, not both")
    if landed:
        return read_landed_feeds(OutputFolder(spark, landed), folder, date)
    if url:
        check_schema(spark, folder, "products")
        products = read_table(spark, folder, "products")
        return read_remote_sales(remote_tables(url, settings), products, date, store)
    return PointOfSale.read(spark, folder)


def read_tickets(
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    landed: str | None = None,
) -> DataFrame:
    """Read and assemble all tickets from the raw or ``landed`` feeds."""
    return assemble_tickets(read_sales(spark, folder, landed), rules)


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read and merge the two customer registries."""
    return merge_registries(
        *read_tables(spark, folder, "customer_registry", "new_customers")
    )


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the change feed of the XML invoice table as a batch DataFrame."""
    return read_table(spark, folder, "document_changes")


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read the named source tables without transforming them."""
    return [read_table(spark, folder, name) for name in table_names]
