"""Suggest typo corrections for customer numbers that are not in the registry.

To avoid pairwise comparisons, entered and registered numbers are expanded into single-edit
variants and equi-joined on edit type and variant. The join produces no false positives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_RULES, Rules
from tillbook.functions.records import Fields, to_map
from tillbook.operators.joins import join_lookup
from tillbook.operators.tenders import identified_tenders
from tillbook.sources.scratch import checkpoint

# Hash variants of this length or more so that long, malformed values still give small join keys.
_DIGEST_LENGTH = 64


def find_customer_number_near_matches(
    tenders: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each unregistered ``document`` to every registered ``candidate`` one edit away.

    The ``slip`` column holds the edit type.
    """
    registered = registry.select("document").filter(F.col("document") != "")
    entered = identified_tenders(tenders, rules).select(
        F.col("customer").alias("document")
    )
    unregistered = entered.distinct().join(registered, "document", "left_anti")

    unchanged = F.array(_hash_if_long(F.col("document")))
    deletions = _variants_by_position(_delete_char)
    masks = _variants_by_position(_mask_char)
    transpositions = _variants_by_position(_transpose_chars)
    entered_variants = {
        "extra": deletions,
        "dropped": unchanged,
        "replaced": masks,
        "swapped": transpositions,
    }
    registered_variants = {
        "extra": unchanged,
        "dropped": deletions,
        "replaced": masks,
        "swapped": unchanged,
    }

    candidates = _explode_variants(registered, registered_variants).withColumnRenamed(
        "document", "candidate"
    )
    matches = _explode_variants(unregistered, entered_variants).join(
        candidates, ["slip", "spelling"]
    )
    pairs = checkpoint(matches.select("document", "candidate", "slip"))
    candidate_counts = pairs.groupBy("document").agg(F.count("*").alias("candidates"))
    return join_lookup(pairs, candidate_counts, ["document"], "inner")


def _explode_variants(numbers: DataFrame, variants: Fields) -> DataFrame:
    by_edit_type = numbers.select(
        "document", F.explode(to_map(variants)).alias("slip", "spellings")
    )
    return by_edit_type.select(
        "document", "slip", F.explode("spellings").alias("spelling")
    )


def _variants_by_position(edit_fn: Callable[[Column], Column]) -> Column:
    positions = F.sequence(F.lit(1), F.length("document"))
    return F.array_distinct(
        F.transform(positions, lambda place: _hash_if_long(edit_fn(place)))
    )


def _delete_char(place: Column) -> Column:
    return F.overlay("document", F.lit(""), place, 1)


def _mask_char(place: Column) -> Column:
    """Remove the character at position ``place`` and prefix the result with that position."""
    return F.concat_ws(":", place.cast("string"), _delete_char(place))


def _transpose_chars(place: Column) -> Column:
    return F.overlay(
        "document", F.reverse(F.substring("document", place, F.lit(2))), place
    )


def _hash_if_long(variant: Column) -> Column:
    return F.when(F.length(variant) < _DIGEST_LENGTH, variant).otherwise(
        F.sha2(variant, 256)
    )
