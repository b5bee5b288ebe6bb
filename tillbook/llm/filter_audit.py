"""Audit how many rows each filter removes under every ordering, and attribute the removals.

A filter only sees rows that passed the earlier ones, so counts from a single ordering are biased.
However, a step's removals depend only on the set of preceding filters, so each step maps to an edge
of the ``lattice``. Documents are aggregated once by the set of filters they fail, and per-edge
removals are derived from that histogram. Weighting each edge by its number of orderings gives each
filter's Shapley value. The same edges provide the per-step counts for every ordering.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.records import is_true
from tillbook.functions.text import fingerprint
from tillbook.llm.batches import map_text_column, to_utf8_bytes
from tillbook.llm.lattice import Lattice
from tillbook.llm.rows import doc_id
from tillbook.sources.scratch import staged

MAX_LISTED_ORDERS = 5040
_EDGES_SCHEMA = "array<struct<state: int, bit: int, name: string, orders: bigint>>"
_UPPERCASE_BYTES = ascii_uppercase.encode()
_SYMBOLS = b"#$%&*|"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for ``evaluate_standard_filters``. A value equal to a threshold passes."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capital_percent: int = 10


def evaluate_standard_filters(
    documents: DataFrame,
    labels: DataFrame,
    group_col: str = "lang",
    thresholds: FilterThresholds = FilterThresholds(),
) -> DataFrame:
    """Flag which of five common filters each document (``doc_id``, ``text``) fails.

    The filters are ``A`` (too few words), ``B`` (too few distinct words), ``C`` (too many uppercase
    letters), ``D`` (contains any of ``#$%&*|``) and ``E`` (exact duplicate of a document with a
    smaller ``doc_id``, by SHA-256). Words are split on ASCII whitespace. The result also contains
    ``doc_id``, ``group_col`` aliased as ``part``, and the ``good`` and ``toxic`` flags derived from
    ``labels`` (``doc_id``, ``quality``, ``toxic``).

    A null text or part is treated as empty, and texts are never truncated. Each input row produces
    one output row. Rows sharing an id are not duplicates of each other, and rows with a null id are
    excluded from duplicate detection. A label is set if any of the document's rows in ``labels``
    has the value 1 for it. Empty input returns no rows, and extra columns are ignored.
    """
    part = F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("part")
    metrics_schema = "words bigint, distinct_words bigint, chars bigint, capitals bigint, symbols bigint"
    digest = fingerprint(to_utf8_bytes("text")).alias("digest")
    metrics_df = staged(
        documents.select(
            doc_id(),
            part,
            digest,
            map_text_column(_compute_text_metrics, "text", metrics_schema),
        )
    )
    # The join key includes the id so that a large group of duplicates does not become a hot key.
    originals_df = metrics_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    label_flags_df = labels.groupBy(doc_id()).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    flag_exprs = {
        "A": F.col("words") < thresholds.min_words,
        "B": 100 * F.col("distinct_words")
        < thresholds.min_distinct_percent * F.col("words"),
        "C": 100 * F.col("capitals") > thresholds.max_capital_percent * F.col("chars"),
        "D": F.col("symbols") > 0,
        "E": F.col("doc_id").isNotNull() & F.col("is_original").isNull(),
        "good": is_true(F.col("good")),
        "toxic": is_true(F.col("toxic")),
    }
    return (
        metrics_df.join(originals_df, ["digest", "doc_id"], "left")
        .join(label_flags_df, "doc_id", "left")
        .select(
            "doc_id", "part", *(expr.alias(name) for name, expr in flag_exprs.items())
        )
    )


def count_edge_removals(
    flags_df: DataFrame, lattice: Lattice, labels: Sequence[str] = ()
) -> DataFrame:
    """Count kept and removed documents for each ``part`` and lattice edge.

    ``flags_df`` contains ``part``, one boolean column per filter (true if the row fails it), and
    one per entry in ``labels``. The result contains ``part``, the ``edge`` index, its ``filter``,
    its 1-based ``step``, its number of orderings (``orders``), and these row counts:

    - ``kept`` and ``removed``: rows remaining after the step, and rows dropped by it;
    - ``redundant``: rows that fail the filter but were already removed;
    - ``unique_fails``: rows that fail only this filter;
    - ``<label>_lost``: rows with that label that the step removes.

    ``shapley`` is the filter's removals summed over all orderings; divide it by the number of
    orderings to get the Shapley value. Every edge gets a row, even if its counts are zero. A null
    filter flag counts as a pass, a null label as false, and a null part as its own group. Duplicate
    rows are all counted. Empty input returns no rows, and extra columns are ignored.
    """
    failure_mask = sum(
        F.when(flags_df[name], bit).otherwise(0) for name, bit in lattice.bits.items()
    )
    lost_cols = [f"{label}_lost" for label in labels]
    histogram_df = flags_df.groupBy("part", failure_mask.alias("failed")).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(label).alias(lost_col)
            for label, lost_col in zip(labels, lost_cols)
        ),
    )

    def sum_if(condition: Column, name: str, value_col: str = "rows") -> Column:
        return F.sum(F.when(condition, F.col(value_col)).otherwise(0)).alias(name)

    edges = _constant([edge._asdict() for edge in lattice.edges], _EDGES_SCHEMA)
    reaches_step = F.col("failed").bitwiseAND(F.col("along.state")) == 0
    fails_filter = F.col("failed").bitwiseAND(F.col("along.bit")) != 0
    edge_counts_df = (
        histogram_df.select("*", F.posexplode(edges).alias("edge", "along"))
        .groupBy(
            "part",
            "edge",
            F.col("along.name").alias("filter"),
            (F.bit_count("along.state") + 1).alias("step"),
            "along.orders",
        )
        .agg(
            sum_if(reaches_step & ~fails_filter, "kept"),
            sum_if(reaches_step & fails_filter, "removed"),
            sum_if(~reaches_step & fails_filter, "redundant"),
            sum_if(F.col("failed") == F.col("along.bit"), "unique_fails"),
            *(
                sum_if(reaches_step & fails_filter, lost_col, value_col=lost_col)
                for lost_col in lost_cols
            ),
        )
    )
    weighted_removals = F.sum(F.col("orders") * F.col("removed"))
    return edge_counts_df.withColumn(
        "shapley", weighted_removals.over(Window.partitionBy("part", "filter"))
    )


def compute_shapley_values(flags_df: DataFrame, lattice: Lattice) -> DataFrame:
    """Compute the Shapley value of each ``filter`` per ``part``, as ``mean_removed``.

    The values sum to the number of rows removed from the part. Orderings are not enumerated, so
    this scales to many filters. Takes the same input as ``count_edge_removals``.
    """
    mean_removed = (F.col("shapley") / lattice.n_orders).alias("mean_removed")
    edge_counts_df = count_edge_removals(flags_df, lattice)
    return edge_counts_df.select(
        "part", "filter", "unique_fails", mean_removed
    ).distinct()


def audit_filter_orders(
    flags_df: DataFrame,
    lattice: Lattice,
    labels: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Return the ``count_edge_removals`` counts for each ``part``, ``filter_order`` and ``step``.

    An ordering is identified by its filter names joined with ``separator``. Raises ``ValueError``
    for more than ``MAX_LISTED_ORDERS`` orderings; ``count_edge_removals`` and
    ``compute_shapley_values`` provide the same information without that limit.
    """
    if lattice.n_orders > MAX_LISTED_ORDERS:
        raise ValueError(f"{lattice.n_orders} orders are too many to list")
    order_names = [
        list(map(separator.join, orders)) for orders in lattice.orders_by_edge()
    ]
    filter_order = F.explode(
        _constant(order_names, "array<array<string>>")[F.col("edge")]
    )
    edge_counts_df = count_edge_removals(flags_df, lattice, labels)
    metric_cols = edge_counts_df.drop("part", "edge", "filter", "orders").columns
    return edge_counts_df.select(
        "part", filter_order.alias("filter_order"), *metric_cols
    )


def _constant(value: list, data_type: str) -> Column:
    """Build a nested literal from one JSON string, since ``lit`` makes a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    n_chars = len(text) - count_bytes(_CONTINUATION_BYTES)
    return (
        len(words),
        len(set(words)),
        n_chars,
        count_bytes(_UPPERCASE_BYTES),
        count_bytes(_SYMBOLS),
    )
