"""Data quality checks that detect invoice errors and their causes before the tax authority does."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions import totals
from tillbook.functions.dates import to_business_month
from tillbook.functions.keys import TICKET_KEY, store_number
from tillbook.functions.lines import charged_amounts
from tillbook.functions.money import (
    exact,
    money,
    zero_if_null,
    ratio,
    total,
    vat_within,
)
from tillbook.functions.records import alias_columns, to_struct
from tillbook.functions.text import product_join_key
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.tenders import max_allowance_aggs, build_ticket_headers
from tillbook.operators.totals import (
    compute_class_totals,
    combine_totals,
    with_legal_totals,
)
from tillbook.reports.tills import TOLERANCE

SAMPLE_ONE_IN = 100
MIN_SAMPLE_SIZE = 5
# Ticket hashes are ranked in 16^3 prefix buckets per stratum.
_HASH_PREFIX_DIGITS = 3


def audit_invoice_arithmetic(
    lines: DataFrame, tenders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find header totals that differ by over a cent from the invoice's lines, taxes or allowances.

    Only tickets with a single set of totals are checked.
    """
    charged = charged_amounts(F.col)
    is_printed = F.col("kind").isNotNull()
    sum_aggs = {
        "printed_amount": F.sum(F.when(is_printed, charged["line_amount"])),
        "printed_vat": F.sum(
            F.when(is_printed & ~F.col("is_bag"), charged["tax_amount"])
        ),
        "summary_tax": totals.rate_totals(totals.sum_of_rows)["tax_amount"],
    }
    ticket_totals = combine_totals(
        compute_class_totals(lines, *alias_columns(sum_aggs)),
        *(total(name).alias(name) for name in sum_aggs)
    )
    allowance_aggs = max_allowance_aggs(rules)
    deduction_cols = ("expense_discount", "change_adjustment", *allowance_aggs)
    single_header_tickets = (
        build_ticket_headers(tenders, rules, *alias_columns(allowance_aggs))
        .groupBy(*TICKET_KEY)
        .agg(
            F.count("*").alias("headers"),
            *(F.max(name).alias(name) for name in deduction_cols)
        )
        .filter(F.col("headers") == 1)
    )
    checks = {
        "line_sum": ("line_extension", F.col("printed_amount")),
        "line_vat": ("tax_amount", F.col("printed_vat")),
        "tax_inclusive": (
            "tax_inclusive",
            F.col("line_extension") + F.col("summary_tax"),
        ),
        "payable": (
            "payable_amount",
            F.col("tax_inclusive") - F.col("allowance_total"),
        ),
    }
    results = [
        to_struct(
            {"rule": F.lit(rule), "stated": F.col(stated), "computed": money(computed)}
        )
        for rule, (stated, computed) in checks.items()
    ]
    return (
        with_legal_totals(
            single_header_tickets, ticket_totals.filter(F.size("own") == 1)
        )
        .select(*TICKET_KEY, F.inline(F.array(*results)))
        .withColumn("difference", money(F.col("stated") - F.col("computed")))
        .filter(F.abs("difference") * 100 > 1)
    )


def audit_scan_vat(scans: DataFrame) -> DataFrame:
    """Find scans whose VAT differs from the amount computed from their price, discount and rate."""
    expected_vat = vat_within(F.col("precio") - F.col("descuento"), F.col("porcentaje"))
    return (
        scans.select(
            *TICKET_KEY,
            "codigo",
            "porcentaje",
            "iva",
            expected_vat.alias("expected_iva")
        )
        .withColumn("difference", exact(F.col("iva") - F.col("expected_iva")))
        .filter(F.abs("difference") > TOLERANCE)
    )


def find_reference_data_gaps(
    scans: DataFrame,
    tenders: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    tender_types: DataFrame,
) -> DataFrame:
    """Find codes in raw scans and tenders that are missing or duplicated in their lookup tables."""

    def find_gaps(
        lookup_name: str,
        df: DataFrame,
        code: Column,
        lookup_df: DataFrame,
        lookup_key: Column,
    ) -> DataFrame:
        # Pre-aggregate by day to shrink the input to the date min/max, which requires a sort.
        code_usage = (
            df.groupBy(code.alias("code"), "fecha_pos")
            .count()
            .filter(F.col("code").isNotNull())
            .groupBy("code")
            .agg(
                F.sum("count").alias("uses"),
                F.min("fecha_pos").alias("first_fecha"),
                F.max("fecha_pos").alias("last_fecha"),
            )
        )
        match_count = zero_if_null(F.col("count"))
        return (
            code_usage.join(
                lookup_df.groupBy(lookup_key.alias("code")).count(), "code", "left"
            )
            .filter(match_count != 1)
            .select(
                F.lit(lookup_name).alias("list_name"),
                "code",
                F.when(match_count == 0, "missing")
                .otherwise("repeated")
                .alias("problem"),
                match_count.alias("matches"),
                "uses",
                "first_fecha",
                "last_fecha",
            )
        )

    scan_key = product_join_key(F.col("codigo"))
    product_key = product_join_key(F.col("prd_code"))
    return union_tables(
        [
            find_gaps("products", scans, scan_key, products, product_key),
            find_gaps(
                "stores",
                tenders,
                store_number(F.col("almacen_pos")),
                stores,
                F.col("numero"),
            ),
            find_gaps(
                "tender_types",
                tenders,
                F.col("medio_pago"),
                tender_types,
                F.col("tipovariedad"),
            ),
        ]
    )


def sample_tickets_for_audit(fiscal_numbers: DataFrame, salt: str) -> DataFrame:
    """Return a weighted ticket sample, stratified by store and month, reproducible from the salt.

    The tickets with the lowest salted hashes are selected. Hashes are uniformly distributed, so
    they are counted by prefix bucket and only the few lowest buckets are ranked, each in its own
    window partition.
    """
    stratum_cols = ["almacen", "month"]
    tickets = (
        fiscal_numbers.select(*TICKET_KEY)
        .distinct()
        .withColumn("month", to_business_month(F.col("fecha")))
        .withColumn("lot", F.sha2(F.concat_ws("|", F.lit(salt), *TICKET_KEY), 256))
        .withColumn("range", F.substring("lot", 1, _HASH_PREFIX_DIGITS))
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.least(
        F.greatest(F.ceil(stratum_size / SAMPLE_ONE_IN), F.lit(MIN_SAMPLE_SIZE)),
        stratum_size,
    )
    rank_offset = F.sum("count").over(stratum_window.orderBy("range")) - F.col("count")
    lowest_buckets = (
        tickets.groupBy(*stratum_cols, "range")
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "sample_size": sample_size,
                "lower_lots": rank_offset,
            }
        )
        .filter(F.col("lower_lots") < F.col("sample_size"))
    )
    bucket_window = Window.partitionBy(*stratum_cols, "range").orderBy(
        "lot", *TICKET_KEY
    )
    return (
        join_lookup(tickets, lowest_buckets, [*stratum_cols, "range"], "inner")
        .withColumn("place", F.col("lower_lots") + F.row_number().over(bucket_window))
        .filter(F.col("place") <= F.col("sample_size"))
        .select(*TICKET_KEY, "month", "lot", "stratum_size", "sample_size")
        .withColumn("weight", ratio(F.col("stratum_size"), F.col("sample_size")))
    )
