"""Enriches tickets with the store profile and invoice number required for invoicing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.fiscal import format_fiscal_number
from tillbook.functions.headers import invoice_header_fields, profile_id
from tillbook.functions.keys import TICKET_KEY, store_number
from tillbook.functions.records import alias_columns
from tillbook.operators.joins import join_lookup
from tillbook.operators.totals import mandate_totals


def build_invoice_numbers(fiscal_numbers: DataFrame) -> DataFrame:
    """Build the invoice number and legal authorisation note for each fiscal row."""
    return fiscal_numbers.select(
        *TICKET_KEY, *alias_columns(format_fiscal_number(F.col))
    )


def with_store_profiles(
    df: DataFrame, stores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``profiles`` array with one profile id per matching row in ``stores``."""
    store_profiles = stores.groupBy("numero").agg(
        F.sort_array(F.collect_list(profile_id(F.col, rules))).alias("profiles")
    )
    return (
        join_lookup(
            df.withColumn("numero", store_number(F.col("almacen"))),
            store_profiles,
            ["numero"],
        )
        .withColumn("profiles", F.coalesce("profiles", F.array()))
        .drop("numero")
    )


def _explode_store_profiles(
    df: DataFrame, stores: DataFrame, rules: Rules
) -> DataFrame:
    with_profiles = with_store_profiles(df, stores, rules)
    return with_profiles.withColumn("profile_id", F.explode("profiles")).drop(
        "profiles"
    )


def attach_context(
    totals: DataFrame,
    fiscal_numbers: DataFrame,
    stores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join each row of ticket totals to every matching invoice number and store profile."""
    with_numbers = totals.join(build_invoice_numbers(fiscal_numbers), list(TICKET_KEY))
    return _explode_store_profiles(with_numbers, stores, rules)


def build_invoice_attributes(
    headers: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the descriptive fields of each ticket header, once per matching row in ``stores``."""
    with_mandate = join_lookup(headers, mandate_totals(lines), TICKET_KEY)
    fields = invoice_header_fields(F.col, F.col, F.col, F.col("profile_id"), rules)
    return _explode_store_profiles(with_mandate, stores, rules).select(
        *TICKET_KEY, *alias_columns(fields)
    )
