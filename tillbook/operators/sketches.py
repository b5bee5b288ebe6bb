"""Compact sketches of customer IDs: HyperLogLog, Misra-Gries and Bloom filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import to_business_month
from tillbook.functions.money import zero_if_null

# 2^14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# Sixteen bits per value, with five set, give a false positive rate of about 0.6 percent.
VALUES_PER_WORD = 4
BITS_SET_PER_VALUE = 5
_BITS_PER_POSITION = 6


def build_reach_sketches(identified_tenders: DataFrame) -> DataFrame:
    """Compute the tender count and a HyperLogLog sketch of customers per store and month."""
    return identified_tenders.groupBy(
        "almacen", to_business_month(F.col("fecha")).alias("month")
    ).agg(
        F.count("*").alias("tender_count"),
        F.hll_sketch_agg("customer", HLL_PRECISION).alias("sketch"),
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a store/month cube of ``build_reach_sketches`` output."""
    return sketches.cube("almacen", "month").agg(
        F.sum("tender_count").alias("tender_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def build_frequent_items_summary(counts: DataFrame, max_items: int) -> DataFrame:
    """Reduce ``uses`` per ``customer`` to a Misra-Gries summary of at most ``max_items`` rows.

    To merge summaries, union them and apply this function again. After any number of merges, each
    count is underestimated by at most the total divided by ``max_items + 1``.
    """
    totals = counts.groupBy("customer").agg(F.sum("uses").alias("uses"))
    top_customers = totals.orderBy(F.desc("uses"), "customer").limit(max_items + 1)
    ranked = F.sort_array(F.collect_list(F.struct("uses", "customer")), asc=False)
    return (
        top_customers.agg(ranked.alias("ranked"))
        .select(
            F.inline("ranked"),
            zero_if_null(F.get("ranked", max_items)["uses"]).alias("cut"),
        )
        .select("customer", (F.col("uses") - F.col("cut")).alias("uses"))
        .filter(F.col("uses") > 0)
    )


def _compute_word_and_mask(document: Column, word_count: int) -> dict[str, Column]:
    """Hash with XXH64 (seed 42), using the low bits for the mask and the rest for the word index."""
    digest = F.xxhash64(document)
    mask = F.lit(0).cast("bigint")
    for index in range(BITS_SET_PER_VALUE):
        position = F.shiftrightunsigned(digest, index * _BITS_PER_POSITION).bitwiseAND(
            63
        )
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), position.cast("int")
        )
        mask = mask.bitwiseOR(bit)
    word_index = (
        F.shiftrightunsigned(digest, BITS_SET_PER_VALUE * _BITS_PER_POSITION)
        % word_count
    )
    return {"word": word_index, "mask": mask}


def build_bloom_filter(registry: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the distinct ``document`` values as a table of 64-bit words.

    As a table, the filter can be built and probed in parallel and need not fit on one machine.
    """
    word_count = registry.count() // VALUES_PER_WORD + 1
    return (
        registry.withColumns(_compute_word_and_mask(F.col("document"), word_count))
        .groupBy("word")
        .agg(
            F.bit_or("mask").alias("bits"),
            F.lit(word_count).cast("bigint").alias("word_count"),
        )
    )


def probe_bloom_filter(requests: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_eligible``, which is false only if ``document`` is definitely not registered."""
    first_row = bloom_filter.select("word_count").first()
    mask = F.col("mask")
    return (
        requests.withColumns(
            _compute_word_and_mask(F.col("document"), first_row[0] if first_row else 1)
        )
        .join(bloom_filter, "word", "left")
        .select(
            *requests.columns,
            (zero_if_null(F.col("bits")).bitwiseAND(mask) == mask).alias(
                "maybe_eligible"
            ),
        )
    )
