"""Helpers for reusing column expressions across DataFrame rows and nested array elements.

An expression builder takes a ``Record``, which looks up a field by name, and returns named columns.
Pass ``F.col`` to apply it to a DataFrame, or ``element.getField`` to apply it inside an array.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Record = Callable[[str], Column]
Fields = dict[str, Column]


def alias_columns(fields: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [value.alias(name) for name, value in fields.items()]


def to_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*alias_columns(fields))


def to_map(fields: Mapping[str, Column]) -> Column:
    """Build a map from field names to values. All values must have the same type."""
    return F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))


def select_fields(record: Record, *names: str) -> Fields:
    """Select the named fields from a record."""
    return {name: record(name) for name in names}


def is_true(condition: Column) -> Column:
    """Return whether the condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))
