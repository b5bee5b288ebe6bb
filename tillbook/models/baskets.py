"""Mines frequent itemsets: sets of products that are often bought together.

Itemsets are extended one product at a time over projected baskets (Zaki, "Scalable Algorithms for
Association Mining", 2000). Each row holds a frequent itemset, ``items``, and the ``tail`` of a
basket containing it: the later products that are each frequent together with the itemset. A
candidate is therefore counted only if two of its subsets are frequent, and Spark pre-aggregates the
counts in each partition before the shuffle. MLlib's FP-growth would instead send all baskets
containing a product to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.keys import TICKET_KEY
from tillbook.functions.money import ratio
from tillbook.operators.joins import join_lookup, union_tables
from tillbook.operators.skew import choose_partition_count, shuffled
from tillbook.sources.scratch import staged

MIN_BASKETS = 5
INVERSE_MIN_SUPPORT = 500


def find_frequent_itemsets(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every itemset of two or more products that meets the minimum support."""
    sold_lines = lines.filter((F.col("neto") > 0) & (F.col("codigo") != rules.bag_code))
    basket_items = staged(sold_lines.select(*TICKET_KEY, "codigo").distinct())
    basket_count = basket_items.select(*TICKET_KEY).distinct().count()
    is_frequent = F.col("baskets") >= max(
        MIN_BASKETS, -(-basket_count // INVERSE_MIN_SUPPORT)
    )

    # The number of frequent products is at most INVERSE_MIN_SUPPORT times the mean basket size.
    # This bounds the array collected per basket, however large the basket is.
    frequent_items = staged(
        basket_items.groupBy("codigo")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )
    (row_count,) = frequent_items.agg(F.sum("baskets")).first()
    num_partitions = choose_partition_count(lines.sparkSession, row_count or 0)
    projected = staged(
        shuffled(
            join_lookup(basket_items, frequent_items, ["codigo"], "left_semi"),
            TICKET_KEY,
            num_partitions,
        )
        .groupBy(*TICKET_KEY)
        .agg(F.sort_array(F.collect_list("codigo")).alias("tail"))
        .filter(F.size("tail") > 1)
        .select(F.array().cast("array<string>").alias("items"), "tail")
    )
    levels = []
    while not levels or not projected.isEmpty():
        extended = _extend_itemsets(projected)
        candidates = extended.select("items", F.explode("tail").alias("added"))
        counts = candidates.groupBy("items", "added").agg(F.count("*").alias("baskets"))
        levels.append(staged(counts.filter(is_frequent)))
        projected = staged(_prune_candidates(extended, levels[-1]))

    return union_tables(levels).select(
        F.array_append("items", F.col("added")).alias("items"),
        (F.size("items") + 1).alias("item_count"),
        "baskets",
        ratio(F.col("baskets"), F.lit(basket_count)).alias("support"),
    )


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend each itemset with each product in its tail; the later products form the new tail."""
    return projected.select("*", F.posexplode("tail").alias("place", "added")).select(
        F.array_append("items", F.col("added")).alias("items"),
        F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
    )


def _prune_candidates(extended: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Restrict each tail to frequent extensions and drop rows with fewer than two left."""
    extensions = frequent_itemsets.groupBy("items").agg(
        F.collect_list("added").alias("extensions")
    )
    return (
        join_lookup(extended.filter(F.size("tail") > 1), extensions, ["items"], "inner")
        .select(
            "items", F.sort_array(F.array_intersect("extensions", "tail")).alias("tail")
        )
        .filter(F.size("tail") > 1)
    )
