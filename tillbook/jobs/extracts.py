"""Writes derived tables for downstream systems and analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.operators.changes import DOCUMENT_ID, build_status_history
from tillbook.operators.payloads import shred_json_invoices
from tillbook.operators.sketches import build_bloom_filter, build_reach_sketches
from tillbook.operators.tenders import identified_tenders
from tillbook.sources.output import OutputFolder, Table

MERGED_REGISTRY = Table("merged_registry")
REGISTRY_FILTER = Table(
    "registry_filter", sort_by=("word",), options={"compression": "zstd"}
)
REACH_SKETCHES = Table("reach_sketches")
STORED_INVOICE_LINES = Table("stored_invoice_lines", sort_by=(DOCUMENT_ID,))
STATUS_HISTORY = Table("status_history", sort_by=(DOCUMENT_ID, "period_no"))


def merge_customer_registries(registry: DataFrame, output: OutputFolder) -> DataFrame:
    """Append the customer IDs from a ``merge_registries`` result that are not yet stored.

    Returns the input with an ``action``: inserted if absent from the main registry, else kept.
    """
    with output.commit() as commit:
        commit.append_new(
            MERGED_REGISTRY, registry.select("document").toDF("cedula"), ["cedula"]
        )
    action = F.when(F.col("main_rows") == 0, "inserted").otherwise("kept")
    return registry.withColumn("action", action)


def write_registry_filter(registry: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the Bloom filter that POS terminals use to rule out unregistered customers offline."""
    return _overwrite_and_read(output, REGISTRY_FILTER, build_bloom_filter(registry))


def write_reach_sketches(
    tenders: DataFrame, output: OutputFolder, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write a mergeable sketch of distinct customers per store and month."""
    return _overwrite_and_read(
        output, REACH_SKETCHES, build_reach_sketches(identified_tenders(tenders, rules))
    )


def write_stored_invoice_lines(documents: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the lines of the stored JSON invoices as a flat table."""
    return _overwrite_and_read(
        output, STORED_INVOICE_LINES, shred_json_invoices(documents)
    )


def write_status_history(changes: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the periods that each XML invoice spent in each status."""
    return _overwrite_and_read(output, STATUS_HISTORY, build_status_history(changes))


def _overwrite_and_read(output: OutputFolder, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the whole table and read it back."""
    with output.commit() as commit:
        commit.replace(table, df)
    return output.read(table)
