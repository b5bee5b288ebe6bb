"""Transform item scans into invoice lines."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.lines import (
    classify_line,
    format_line_discount,
    format_invoice_line,
    format_line_tax,
)
from tillbook.functions.money import exact, money, zero_if_null, without_vat
from tillbook.functions.records import Fields, alias_columns
from tillbook.functions.styles import TEXT_STYLE
from tillbook.functions.text import product_join_key
from tillbook.operators.joins import (
    broadcast_if_small,
    is_over_broadcast_threshold,
    union_tables,
)
from tillbook.operators.ordering import OrderedGroups
from tillbook.operators.skew import Groups, SkewSplit, aggregate_with_skew_handling
from tillbook.sources.scratch import staged

# Grouping key: scans of one ticket that share these values are aggregated into one line.
LINE_KEY = (
    "codigo",
    "remision",
    "fecha_hora",
    "rec1",
    "family",
    "hora_pos",
    "porcentaje",
    "desc_iva",
)
LINE_ORDER = (*LINE_KEY, "description")
LINE_DETAIL = (
    "codigo",
    "description",
    "indicat3",
    "kind",
    "vat_excluded",
    "is_bag",
    "porcentaje",
    "cantidad",
    "precio",
    "descuento",
    "iva",
    "neto",
    "gross",
    "discount",
)
PRINTED_DETAIL = tuple(
    name for name in LINE_DETAIL if name not in ("indicat3", "vat_excluded")
)
DESCRIPTION_WIDTH = 18


def group_scans_into_lines(
    scans: DataFrame, *extra_aggs: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate repeated scans and their voids into lines, flagging zero-net lines as ``voided``.

    Unless already partitioned by ticket (see ``repartition_unless_skewed``), the scans are
    partially aggregated and then shuffled by the full line key, so a long ticket does not skew one
    task. ``extra_aggs`` adds aggregates; ``also_by`` adds grouping columns determined by the ticket.
    """
    group_keys = [*TICKET_KEY, *LINE_KEY, *also_by]
    # min() on a string forces a sort-based aggregation, and sorting is fastest when the leading
    # column is fixed-width and has few ties.
    time_first_keys = [
        "fecha_hora",
        *(name for name in group_keys if name != "fecha_hora"),
    ]
    lines = scans.groupBy(*time_first_keys).agg(
        exact(F.sum("cantidad")).alias("cantidad"),
        exact(F.sum("precio")).alias("precio"),
        exact(F.sum("descuento")).alias("descuento"),
        money(F.sum(money(F.col("iva")))).alias("iva"),
        money(F.sum(money(F.col("neto")))).alias("neto"),
        F.min("indicat3").alias("indicat3"),
        (zero_if_null(F.sum("neto")) == 0).alias("voided"),
        *extra_aggs,
    )
    return lines.select(*group_keys, *lines.columns[len(group_keys) :])


def has_overflow() -> Column:
    """Return an aggregate for ``extra_aggs`` that flags lines where a sum overflowed to null."""
    sums = [(F.sum(name), exact) for name in ("cantidad", "precio", "descuento")]
    sums += [(F.sum(money(F.col(name))), money) for name in ("iva", "neto")]
    overflow_flags = (
        amount.isNotNull() & cast_fn(amount).isNull() for amount, cast_fn in sums
    )
    return F.greatest(*overflow_flags).alias("overflowed")


def strip_tax(lines: DataFrame) -> DataFrame:
    """Add ``gross`` and ``discount``: the line's price and discount excluding VAT."""
    vat_rate = F.col("porcentaje")
    return lines.withColumns(
        {
            "gross": without_vat(F.col("precio"), vat_rate),
            "discount": without_vat(F.col("descuento"), vat_rate),
        }
    )


def consolidate_lines(scans: DataFrame) -> DataFrame:
    """Return one row per sold or refunded line, excluding voided lines."""
    return strip_tax(
        group_scans_into_lines(scans).filter(~F.col("voided")).drop("voided")
    )


def prune_catalogue(products: DataFrame, scans: DataFrame) -> DataFrame:
    """Prune a large catalogue to the scanned products, and broadcast it if small enough.

    A chain sells only a fraction of the products it has ever listed, so a catalogue over the
    broadcast threshold may fit once pruned. Pruning costs an extra read of the scanned codes.
    """
    if not is_over_broadcast_threshold(products):
        return products
    scanned_codes = staged(
        scans.select(product_join_key(F.col("codigo")).alias("product")).distinct()
    )
    pruned = products.join(
        scanned_codes,
        product_join_key(F.col("prd_code")) == F.col("product"),
        "left_semi",
    )
    description = F.substring("prd_desc", 1, DESCRIPTION_WIDTH).alias("prd_desc")
    return broadcast_if_small(staged(pruned.select("prd_code", description)))


def describe_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``description`` from the catalogue. Duplicate catalogue entries duplicate the line.

    If the catalogue is too large to broadcast even after ``prune_catalogue``, the lines are
    shuffled, and adaptive execution splits the partitions skewed by bags and other best sellers.
    """
    catalogue = products.select(
        product_join_key(F.col("prd_code")).alias("product"),
        F.substring("prd_desc", 1, DESCRIPTION_WIDTH).alias("description"),
    )
    join_condition = product_join_key(F.col("codigo")) == F.col("product")
    return lines.join(catalogue, join_condition, "left").drop("product")


def classify_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``kind``, ``vat_excluded`` and ``is_bag``."""
    return lines.withColumns(classify_line(F.col, rules))


def enrich_lines(
    lines: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add pre-VAT amounts, descriptions and classification to ``group_scans_into_lines`` output."""
    return classify_lines(describe_products(strip_tax(lines), products), rules)


def sold_lines(
    scans: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return consolidated, classified lines with descriptions, used to compute all totals."""
    return classify_lines(describe_products(consolidate_lines(scans), products), rules)


def scanned_lines(
    scans: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``sold_lines`` plus the ``voided`` lines, so that every scanned ticket has a row.

    Voided lines have no goods class, which excludes them from all totals.
    """
    lines = group_scans_into_lines(scans, has_overflow())
    indicator_unless_voided = F.when(~F.col("voided"), F.col("indicat3"))
    return enrich_lines(
        lines.withColumn("indicat3", indicator_unless_voided), products, rules
    )


def merge_scans(
    scans: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    ticket_stats: Groups | None = None,
) -> DataFrame:
    """Merge scans into lines with ``merge_fn`` (e.g. ``consolidate_lines``), bounding task size.

    Pass ``ticket_stats`` to reuse skew statistics already computed by ticket key.
    """
    splits = (ticket_stats or Groups.of(scans, TICKET_KEY)).parts(scans)
    return union_tables(_apply_merge(split, merge_fn) for split in splits)


def _apply_merge(
    scans: SkewSplit, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if scans.hot and scans.partitions:
        return aggregate_with_skew_handling(
            scans.rows, [*TICKET_KEY, *LINE_KEY], merge_fn
        )
    return merge_fn(scans.rows)


def number_lines(
    lines: DataFrame, is_skewed: bool | None = None, partitions: int | None = None
) -> DataFrame:
    """Add ``line_no``, the row number within each ticket ordered by ``LINE_ORDER``."""
    ordered = OrderedGroups.of(lines, TICKET_KEY, LINE_ORDER, is_skewed, partitions)
    return (
        ordered.numbered("line_no")
        .rows()
        .withColumn("line_no", F.col("line_no").cast("int"))
    )


def build_detail_lines(
    scans: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``sold_lines`` with line numbers, used to build all per-line printed output."""
    merge_fn = partial(sold_lines, products=products, rules=rules)
    splits = Groups.of(scans, TICKET_KEY).parts(scans)
    numbered = union_tables(
        number_lines(_apply_merge(split, merge_fn), split.hot, split.partitions)
        for split in splits
    )
    return numbered.select(*TICKET_KEY, "line_no", *LINE_DETAIL)


def filter_printed_lines(detail_lines: DataFrame) -> DataFrame:
    """Keep classified lines and add ``line_id``. Dropped lines leave gaps in the numbering."""
    classified = detail_lines.filter(F.col("kind").isNotNull())
    return classified.withColumn("line_id", F.col("line_no").cast("string"))


def order_lines(
    detail_lines: DataFrame,
    is_skewed: bool | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Return printed lines with their invoice ``position``, ordering ``line_id`` as a string."""
    ordered = OrderedGroups.of(
        filter_printed_lines(detail_lines),
        TICKET_KEY,
        ["line_id"],
        is_skewed,
        partitions,
    )
    return ordered.numbered("position").rows()


def _select_printed_fields(detail_lines: DataFrame, fields: Fields) -> DataFrame:
    return filter_printed_lines(detail_lines).select(
        *TICKET_KEY, "line_id", *alias_columns(fields)
    )


def invoice_lines(detail_lines: DataFrame) -> DataFrame:
    """Return the formatted line amounts for own goods, mandate goods and the bag levy."""
    return _select_printed_fields(detail_lines, format_invoice_line(F.col, TEXT_STYLE))


def line_taxes(detail_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the tax entry for each printed line."""
    return _select_printed_fields(
        detail_lines, format_line_tax(F.col, TEXT_STYLE, rules)
    )


def line_discounts(detail_lines: DataFrame) -> DataFrame:
    """Build the discount entry for each printed line."""
    return _select_printed_fields(detail_lines, format_line_discount(F.col, TEXT_STYLE))
