"""Grouping and aggregation over small per-ticket array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY_TOTAL_TYPE
from tillbook.functions.records import Fields, Record, to_struct


def array_sum(items: Column, addend: Callable[[Record], Column]) -> Column:
    """Sum amounts over an array of structs like SQL SUM: skip nulls, return null if none remain."""

    def add(acc: Column, item: Column) -> Column:
        amount = addend(item.getField)
        return F.coalesce(acc + amount, acc, amount).try_cast(MONEY_TOTAL_TYPE)

    return F.aggregate(items, F.lit(None).cast(MONEY_TOTAL_TYPE), add)


def array_group_by(
    items: Column, key: str, agg_func: Callable[[Column], Fields]
) -> Column:
    """Group items by ``key``, returning a struct of key and aggregates per group, in key order."""

    def get_group(value: Column) -> Column:
        return F.filter(items, lambda item: item[key].eqNullSafe(value))

    groups = F.transform(F.sort_array(F.array_distinct(items[key])), get_group)
    return F.transform(
        groups, lambda group: to_struct({key: group[0][key]} | agg_func(group))
    )


def array_flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each item and flatten the resulting arrays."""
    return F.flatten(F.transform(items, func))
