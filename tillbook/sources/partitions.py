"""Partitioning schemes for output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import is_calendar_date, to_business_month

BLOCK_SIZE = 1_000_000
BLOCK_FOLDERS = 1024
MALFORMED_DATE_FOLDERS = 16
_MALFORMED_PREFIX = "odd-"


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``<name>=<value>`` partitions, either date-based or fixed in number.

    ``column`` names a column that is constant within each partition, except malformed-date ones.
    """

    name: str
    value: Callable[[], Column]
    column: str | None = None

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the sorted partition folders that the rows belong to."""
        values = df.select(self.value()).distinct().collect()
        return sorted(f"{self.name}={value}" for (value,) in values)

    def holds_one_value(self, partition: str, columns: Sequence[str]) -> bool:
        """Return whether ``columns`` are guaranteed to be constant within the partition."""
        return list(columns) == [self.column] and not partition.startswith(
            f"{self.name}={_MALFORMED_PREFIX}"
        )


def _partition_value(period: Column) -> Column:
    """Return ``period``, or one of a few hash buckets if the unvalidated date is malformed."""
    fecha = F.col("fecha")
    malformed_bucket = F.concat(
        F.lit(_MALFORMED_PREFIX), F.pmod(F.xxhash64(fecha), MALFORMED_DATE_FOLDERS)
    )
    return F.when(is_calendar_date(fecha), period).otherwise(malformed_bucket)


BY_BUSINESS_DATE = Partitioning(
    "business_date", lambda: _partition_value(F.col("fecha")), "fecha"
)
BY_BUSINESS_MONTH = Partitioning(
    "business_month", lambda: _partition_value(to_business_month(F.col("fecha")))
)


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by the calendar day of a timestamp column, which must not be null."""
    return Partitioning(
        "calendar_day", lambda: F.col(timestamp_col).cast("date").cast("string")
    )


def partition_by_block(id_col: str) -> Partitioning:
    """Partition by ranges of sequential IDs, so that recent rows touch few partitions."""
    return Partitioning(
        "block", lambda: F.pmod(F.floor(F.col(id_col) / BLOCK_SIZE), BLOCK_FOLDERS)
    )
