"""Assemble all the data for a ticket's invoices into one compact row.

Each feed is shuffled once into per-day hash buckets of tickets (the ``lot`` column), or not at all
if it was landed already bucketed. Lines, aggregated tenders and fiscal numbers are combined within
each bucket. A ticket row holds the same data as its invoice document in a fraction of the space,
so the document is rendered last.

If a ticket may be too large for one task, it is split into slices that are pre-aggregated
separately, and only their sorted arrays and partial sums are merged.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import cache, partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions import faults, totals
from tillbook.functions.arrays import array_flat_map, array_group_by, array_sum
from tillbook.functions.headers import HEADER_KEY, is_payment
from tillbook.functions.keys import LOT_KEY, TICKET_KEY, ticket_hash
from tillbook.functions.lines import MANDATE_CLASS, goods_class
from tillbook.functions.money import money
from tillbook.functions.records import (
    Fields,
    Record,
    is_true,
    alias_columns,
    select_fields,
    to_struct,
)
from tillbook.operators.context import with_store_profiles
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.lines import (
    LINE_DETAIL,
    LINE_ORDER,
    PRINTED_DETAIL,
    enrich_lines,
    group_scans_into_lines,
    has_overflow,
    prune_catalogue,
)
from tillbook.operators.long_tickets import concat_slices, with_slices
from tillbook.operators.skew import (
    choose_partition_count,
    estimate_group_sizes,
    shuffled,
)
from tillbook.operators.tenders import (
    PAYMENT_KEY,
    max_allowance_aggs,
    select_payment_names,
    build_ticket_headers,
)
from tillbook.operators.totals import allowances_if_own_goods, with_allowance_base
from tillbook.sources.scratch import checkpoint
from tillbook.sources.tables import PointOfSale

ASSEMBLED_COLUMNS = (
    "reasons",
    "withheld",
    "invoices",
    "line_count",
    "lines",
    "payments",
    "taxes",
    "allowances",
    "mandate",
)
HEADER_FIELDS = (*HEADER_KEY, "expense_discount", "change_adjustment", "cuotas")
NUMBER_FIELDS = (
    "prefijo",
    "consecutivo_fiscal",
    "resolucion",
    "fecha_ini",
    "fecha_fin",
    "rango_ini",
    "rango_fin",
    "nro_terminal",
)
_UNBOUNDED_BUCKET_COUNT = 1 << 30
_EXCLUDED = "_left_out"
# Each of a day's buckets is written as a file, so this minimum size avoids small files.
_MIN_BUCKET_ROWS = 25_000
# Buckets are hash-partitioned. With fewer per core, a few waves of tasks would be badly unbalanced.
_BUCKETS_PER_CORE = 16
# Headers and fiscal rows need no ordering across slices, so they are hashed into this many.
_NUM_HASH_SLICES = 256
# For each array of sums: the grouping key and the per-line expressions to sum.
_SUM_SPECS = {
    "classes": ("goods_class", totals.GOODS_ADDENDS),
    "taxes": ("porcentaje", totals.RATE_ADDENDS),
}


def assemble_tickets(
    sales: PointOfSale,
    rules: Rules = DEFAULT_RULES,
    measure: bool = True,
    by_day: bool = False,
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    """Build one row per ticket found in any feed, regardless of size, omitting ``excluded_keys``.

    ``lines``, ``payments``, ``taxes``, ``allowances`` and ``mandate`` are shared by the ticket's
    ``invoices``. Each invoice combines a header, an own-goods class, a fiscal number and a store
    profile. A valid ticket has one; there are none if a part is missing or the ticket is
    ``withheld``. ``reasons`` lists the ticket's validation failures.

    ``measure`` and ``by_day`` affect only the query plan, never the result. With ``measure=False``,
    evaluation is fully lazy and tickets are always sliced in case of skew. With ``by_day=True``,
    each partition holds few business days, so a date-partitioned write needs no further shuffle.
    """
    if excluded_keys is not None:
        # Union the keys with the fiscal rows, because a join would shuffle every feed again.
        exclusion_markers = (
            excluded_keys.select(*TICKET_KEY)
            .distinct()
            .withColumn(_EXCLUDED, F.lit(True))
        )
        sales = replace(
            sales,
            fiscal_numbers=union_tables([sales.fiscal_numbers, exclusion_markers]),
            buckets=None,
        )
    is_skewed = True
    num_buckets = _UNBOUNDED_BUCKET_COUNT
    partitions = None
    if measure:
        is_skewed, num_buckets, partitions = probe_tickets(sales.feeds)
        sales = replace(sales, products=prune_catalogue(sales.products, sales.scans))
    if is_skewed or not sales.buckets:
        bucket_id = F.pmod(
            ticket_hash(), F.lit(num_buckets if by_day else _UNBOUNDED_BUCKET_COUNT)
        )
        sales = sales.narrowed(lambda feed: feed.withColumn("lot", bucket_id))
    if is_skewed:
        aggregated = _merge_slices(
            build_ticket_slices(sales, rules, partitions), partitions
        )
    else:
        aggregated = _aggregate_whole_tickets(sales, rules, sales.buckets or partitions)
    if excluded_keys is not None:
        aggregated = aggregated.filter(~is_true(F.col(_EXCLUDED)))

    tickets = with_store_profiles(
        aggregated.withColumns(_own_and_mandate_columns()), sales.stores, rules
    )
    return (
        with_allowance_base(tickets)
        .withColumns(_allowance_and_reason_columns())
        .withColumn("withheld", F.exists("reasons", faults.withholds))
        .withColumn("invoices", _build_invoice_array())
        .select(*TICKET_KEY, *ASSEMBLED_COLUMNS)
    )


def staged_tickets(sales: PointOfSale, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assemble tickets by day and checkpoint them for reuse in a job's writes and reports.

    A checkpoint preserves partitioning and avoids converting the nested rows to a columnar format.
    """
    return checkpoint(assemble_tickets(sales, rules, by_day=True))


def probe_tickets(feeds: Iterable[DataFrame]) -> tuple[bool, int, int | None]:
    """Return whether any ticket is a hot key, the bucket count and the partition count.

    The bucket count is sized so that the busiest day does not overload a partition. The partition
    count comes from ``choose_partition_count``.
    """
    keys = union_tables(feed.select(*TICKET_KEY) for feed in feeds)
    by_day = estimate_group_sizes(keys, TICKET_KEY).groupBy("fecha")
    daily_stats = by_day.agg(F.bool_or("hot").alias("hot"), F.sum("size").alias("size"))
    is_skewed, max_daily_rows, total_rows = daily_stats.agg(
        F.bool_or("hot"), F.max("size"), F.sum("size")
    ).first()
    if not total_rows:
        return False, 1, None
    partitions = choose_partition_count(keys.sparkSession, total_rows)
    num_tasks = partitions or int(
        keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    target_buckets = max(
        2 * num_tasks,
        _BUCKETS_PER_CORE * keys.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        is_skewed,
        ceil(max_daily_rows / max(total_rows / target_buckets, _MIN_BUCKET_ROWS)),
        partitions,
    )


def build_ticket_slices(
    sales: PointOfSale, rules: Rules = DEFAULT_RULES, partitions: int | None = None
) -> DataFrame:
    """Build sorted arrays and partial sums per ticket and ``slice``. Feeds need a ``lot`` column."""
    line_rows = _build_line_structs(
        with_slices(_build_lines(sales, rules), sales.scans), "slice"
    )
    slice_id = F.pmod(F.hash("headers", "numbers"), _NUM_HASH_SLICES)
    non_line_rows = union_tables(
        [_build_header_structs(sales, rules), _numbers(sales)]
    ).withColumn("slice", slice_id)
    rows = shuffled(
        union_tables([line_rows, non_line_rows]), [*TICKET_KEY, "slice"], partitions
    )
    return (
        _collect_by_ticket(rows, "slice")
        .withColumns(_slice_sum_columns())
        .drop("detail")
    )


def _aggregate_whole_tickets(
    sales: PointOfSale, rules: Rules, partitions: int | None
) -> DataFrame:
    repartition_by_bucket = partial(shuffled, keys=LOT_KEY, partitions=partitions)
    # Spark skips each of these shuffles when it knows the input is already partitioned by bucket.
    sales = sales.narrowed(repartition_by_bucket)
    inputs = (
        _build_line_structs(_build_lines(sales, rules)),
        _build_header_structs(sales, rules),
        _numbers(sales),
    )
    return _collect_by_ticket(
        union_tables(map(repartition_by_bucket, inputs))
    ).withColumns(_line_sum_columns())


def _collect_by_ticket(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate by ticket, collecting ``headers``, ``numbers`` and ``detail`` into sorted arrays."""
    array_aggs = {
        name: F.sort_array(F.collect_list(name))
        for name in ("headers", "numbers", "detail")
    }
    # The aggregation sorts the rows, and a leading hash avoids most full-key comparisons.
    grouped = df.groupBy(ticket_hash(), "lot", *TICKET_KEY, *extra_keys)
    return grouped.agg(
        *alias_columns(
            array_aggs | _tender_sum_aggs() | _line_aggs() | _tender_and_number_aggs()
        )
    )


def _merge_slices(slices: DataFrame, partitions: int | None) -> DataFrame:
    """Merge the output of ``build_ticket_slices`` into one row per ticket."""
    grouped = shuffled(slices, LOT_KEY, partitions).groupBy(
        ticket_hash(), "lot", *TICKET_KEY
    )
    return grouped.agg(*alias_columns(_slice_merge_aggs())).withColumns(
        _merged_sum_columns()
    )


def _build_lines(sales: PointOfSale, rules: Rules) -> DataFrame:
    """Group scans into enriched lines. Also grouping by ``lot`` preserves bucket partitioning."""
    grouped_scans = group_scans_into_lines(sales.scans, has_overflow(), also_by=["lot"])
    return enrich_lines(grouped_scans, sales.products, rules)


def _build_line_structs(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack each line into a struct that sorts in ``LINE_ORDER``. Voided lines get a null struct."""
    fields = dict.fromkeys((*LINE_ORDER, *LINE_DETAIL, "overflowed"))
    line = F.struct(*fields, goods_class(F.col).alias("goods_class"))
    return lines.select(
        *TICKET_KEY,
        "lot",
        *extra_columns,
        F.when(~F.col("voided"), line).alias("detail"),
    )


def _build_header_structs(sales: PointOfSale, rules: Rules) -> DataFrame:
    """Pack each header into a struct, alongside its payments, allowances and validation metrics."""
    payment_lookup = (
        select_payment_names(sales.tender_types)
        .groupBy(F.col("payment_code").alias("medio_pago"))
        .agg(F.collect_set(F.struct(*PAYMENT_KEY)).alias("listed_as"))
        .filter(is_payment(F.col, rules))
    )
    extra_aggs = {
        "payments": F.flatten(F.collect_set("listed_as")),
        **max_allowance_aggs(rules),
        **faults.tender_metrics(rules),
    }
    enriched_tenders = join_lookup(sales.tenders, payment_lookup, ["medio_pago"])
    headers = build_ticket_headers(
        enriched_tenders, rules, *alias_columns(extra_aggs), also_by=["lot"]
    )
    return headers.select(
        *TICKET_KEY, "lot", F.struct(*HEADER_FIELDS).alias("headers"), *extra_aggs
    )


def _numbers(sales: PointOfSale) -> DataFrame:
    fiscal_numbers = sales.fiscal_numbers
    is_excluded = (
        F.col(_EXCLUDED)
        if _EXCLUDED in fiscal_numbers.columns
        else F.lit(False).alias(_EXCLUDED)
    )
    return fiscal_numbers.select(
        *TICKET_KEY, "lot", F.struct(*NUMBER_FIELDS).alias("numbers"), is_excluded
    )


# Cache the expressions below so that streaming jobs do not rebuild them for every micro-batch.


@cache
def _line_sum_columns() -> Fields:
    lines = F.col("detail")
    return {
        "classes": array_group_by(
            lines,
            "goods_class",
            lambda group: totals.goods_sums(partial(array_sum, group)),
        ),
        "taxes": array_group_by(
            lines,
            "porcentaje",
            lambda group: totals.rate_totals(partial(array_sum, group)),
        ),
        **_printed_line_columns(lines),
    }


@cache
def _line_aggs() -> Fields:
    """Return per-ticket aggregates over the output of ``_build_line_structs``.

    Unlike higher-order functions, these support Spark code generation.
    """
    line = F.col("detail")

    def any_line(condition: Callable[[Record], Column]) -> Column:
        return F.bool_or(line.isNotNull() & condition(line.getField))

    return faults.line_metrics(any_line, lambda addend: F.sum(addend(line.getField)))


@cache
def _slice_sum_columns() -> Fields:
    """Return columns for a slice's partial sums and printed line fields.

    The sums keep their wider precision, because sums from other slices may offset them.
    """

    def sum_by_key(key: str, addends: dict) -> Column:
        def sum_group(group: Column) -> Fields:
            return {name: array_sum(group, addend) for name, addend in addends.items()}

        return array_group_by(F.col("detail"), key, sum_group)

    projected_lines = F.transform(
        "detail", lambda line: to_struct(select_fields(line.getField, *PRINTED_DETAIL))
    )
    return {name: sum_by_key(*spec) for name, spec in _SUM_SPECS.items()} | {
        "lines": projected_lines
    }


@cache
def _slice_merge_aggs() -> Fields:
    """Return per-ticket aggregates that merge the output of ``build_ticket_slices``."""
    return {
        **{
            name: F.sort_array(F.flatten(F.collect_list(name)))
            for name in ("headers", "numbers")
        },
        **{name: F.flatten(F.collect_list(name)) for name in _SUM_SPECS},
        "detail": concat_slices("lines"),
        **_tender_sum_aggs(),
        **faults.merge_partial_metrics(_line_aggs() | _tender_and_number_aggs()),
    }


@cache
def _merged_sum_columns() -> Fields:
    def merge_sums(column_name: str, key: str, names: Iterable[str]) -> Column:
        def sum_field(group: Column, name: str) -> Column:
            return money(array_sum(group, lambda record: record(name)))

        return array_group_by(
            F.col(column_name),
            key,
            lambda group: {n: sum_field(group, n) for n in names},
        )

    return {
        name: merge_sums(name, *spec) for name, spec in _SUM_SPECS.items()
    } | _printed_line_columns(F.col("detail"))


def _printed_line_columns(lines: Column) -> Fields:
    """Return columns for the classified lines and their count.

    Line IDs are assigned before filtering and sorted lexicographically: 1, 10, 11, 2.
    """
    line_ids = F.array_remove(F.sequence(F.lit(0), F.size(lines)), 0).cast(
        "array<string>"
    )
    numbered = F.arrays_zip(
        *alias_columns(
            {"line_id": line_ids} | select_fields(lines.getField, *PRINTED_DETAIL)
        )
    )
    # An array filter and its child expressions run without codegen, so apply it only where needed.
    filtered = F.filter(numbered, lambda line: line["kind"].isNotNull())
    classified = F.when(F.col("unclassified_line"), filtered).otherwise(numbered)
    line_count = F.size(F.array_compact(lines["kind"])).cast("bigint")
    return {"line_count": line_count, "lines": F.sort_array(classified)}


@cache
def _own_and_mandate_columns() -> Fields:
    def build_own_struct(sums: Column) -> Column:
        return to_struct(
            {"own_class": sums["goods_class"]} | totals.goods_totals(sums.getField)
        )

    def build_mandate_struct(sums: Column) -> Column:
        return to_struct(totals.goods_totals(sums.getField))

    own_classes = F.filter("classes", lambda sums: sums["goods_class"] != MANDATE_CLASS)
    mandate_class = F.filter(
        "classes", lambda sums: sums["goods_class"] == MANDATE_CLASS
    )
    return {
        "own": F.transform(own_classes, build_own_struct),
        "mandate": totals.goods_totals_or_zeros(
            F.get(F.transform(mandate_class, build_mandate_struct), 0)
        ),
    }


@cache
def _tender_sum_aggs() -> Fields:
    """Return per-ticket payment and allowance aggregates over header rows or slices."""
    return {
        "payments": F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("payments")))
        ),
        "expense": F.max("expense"),
        "change": F.max("change"),
    }


@cache
def _tender_and_number_aggs() -> Fields:
    """Return per-ticket aggregates over the output of ``_build_header_structs`` and ``_numbers``."""
    return {
        **faults.merge_partial_metrics([*faults.TENDER_METRICS, _EXCLUDED]),
        **faults.header_metrics(F.col("headers")),
        **faults.fiscal_number_metrics(F.col("numbers")),
    }


@cache
def _allowance_and_reason_columns() -> Fields:
    return {
        "allowances": allowances_if_own_goods(),
        "reasons": faults.failure_reasons(F.col),
    }


@cache
def _build_invoice_array() -> Column:
    """Build the cross product of headers, own-goods classes, fiscal numbers and store profiles, in that order."""
    own = F.col("own")
    own_or_null = F.when(F.size(own) > 0, own).otherwise(F.array(F.get(own, 0)))

    def expand_profiles(header: Column, own_totals: Column, number: Column) -> Column:
        fields = {"header": header, "own": own_totals, "number": number}
        return F.transform(
            "profiles", lambda profile: to_struct(fields | {"profile_id": profile})
        )

    return array_flat_map(
        F.filter("headers", lambda _: ~F.col("withheld")),
        lambda header: array_flat_map(
            own_or_null,
            lambda own_totals: array_flat_map(
                F.col("numbers"),
                lambda number: expand_profiles(header, own_totals, number),
            ),
        ),
    )
