"""Lookups used by tills: tax authority payment codes and customer eligibility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.operators.joins import broadcast_if_small, join_lookup

# Message suffixes that the till displays after the customer's document number.
ELIGIBLE_TEXT = ": APTO F.E."
NOT_ELIGIBLE_TEXT = ": NO APTO F.E."


def build_payment_code_lookup(
    tender_types: DataFrame, authority_codes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each ``listed_code`` to its authority rows, with a null key for unlisted codes."""
    authority = authority_codes.select(
        F.col("codigo").alias("authority_code"),
        F.col("descripcion").alias("authority_name"),
    )
    code_mapping = tender_types.select(
        F.col("tipovariedad").alias("listed_code"),
        F.col("codigo_dian").alias("authority_code"),
    )
    catch_all = authority.filter(
        F.col("authority_code") == rules.catch_all_payment_code
    )
    return (
        code_mapping.filter(F.col("listed_code").isNotNull())
        .join(authority, "authority_code")
        .unionByName(catch_all, allowMissingColumns=True)
    )


def _join_payment_codes(
    tenders: DataFrame, tender_types: DataFrame, code_lookup: DataFrame, how: str
) -> DataFrame:
    code = F.col("tipovariedad")
    listed_codes = tender_types.select(
        code.alias("medio_pago"), code.alias("_code")
    ).distinct()
    return (
        join_lookup(tenders, listed_codes, ["medio_pago"])
        .join(
            broadcast_if_small(code_lookup),
            F.col("_code").eqNullSafe(F.col("listed_code")),
            how,
        )
        .withColumn("fallback", F.col("_code").isNull())
    )


def map_payment_codes(
    tenders: DataFrame,
    tender_types: DataFrame,
    authority_codes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join tenders to authority codes via ``medio_pago``, returning one row per match.

    Unlisted or null codes fall back to the catch-all code. Tenders whose code is listed but has no
    matching authority row are dropped.
    """
    code_lookup = build_payment_code_lookup(tender_types, authority_codes, rules)
    matched = _join_payment_codes(tenders, tender_types, code_lookup, "inner")
    return matched.select(
        *tenders.columns, "authority_code", "authority_name", "fallback"
    )


def with_authority_code(
    tenders: DataFrame,
    tender_types: DataFrame,
    authority_codes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add each tender's minimum ``authority_code``, or null. No rows are dropped or duplicated."""
    min_codes = (
        build_payment_code_lookup(tender_types, authority_codes, rules)
        .groupBy("listed_code")
        .agg(F.min("authority_code").alias("authority_code"))
    )
    return _join_payment_codes(tenders, tender_types, min_codes, "left").select(
        *tenders.columns, "authority_code"
    )


def merge_registries(customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    """Return one row per registered ``document``, with its row count in each registry."""
    main_registry = customers.select(
        F.col("cedula").alias("document"), F.lit(True).alias("is_main")
    )
    new_registry = new_customers.select("numero_documento", F.lit(False))
    return (
        main_registry.union(new_registry)
        .filter(F.col("document").isNotNull())
        .groupBy("document")
        .agg(
            F.count_if("is_main").alias("main_rows"),
            F.count_if(~F.col("is_main")).alias("new_rows"),
        )
    )


def customer_eligibility(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add eligibility columns by looking up each ``document`` in ``merge_registries`` output."""
    is_eligible = F.col("main_rows").isNotNull()
    message_suffix = F.when(is_eligible, ELIGIBLE_TEXT).otherwise(NOT_ELIGIBLE_TEXT)
    return join_lookup(requests, registry, ["document"]).select(
        *requests.columns,
        F.when(F.col("main_rows") > 0, "main")
        .when(is_eligible, "new")
        .alias("registry"),
        is_eligible.alias("eligible"),
        F.concat("document", message_suffix).alias("message"),
    )


def filter_registered_customers(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep the rows whose ``customer`` appears in ``merge_registries`` output."""
    registered = registry.select(F.col("document").alias("customer"))
    return join_lookup(df, registered, ["customer"], "left_semi").select(*df.columns)
