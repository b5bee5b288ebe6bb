"""Streaming deduplication backed by Spark's state store.

Duplicates can arrive at any time, so standard deduplication would either need unbounded state or
drop late rows. Change feed rows carry increasing sequence numbers, which allow exact results with
a small state.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillbook.sources.output import Commit, OutputFolder, Table
from tillbook.streaming.runner import kept, start

SEQUENCE_BLOCK_SIZE = 1 << 12
# Sequence numbers are interpreted as epoch milliseconds up to this limit (over 4,000 years).
_MAX_EVENT_TIME = 1 << 47


def start_deduplicated_append(
    table: Table,
    df: DataFrame,
    sequence_col: str,
    horizon: int,
    output: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Append each distinct row of a stream to a table exactly once.

    ``sequence_col`` serves as the event time. Unlike a wall-clock timestamp, it is guaranteed to
    match across duplicates, so a row whose state has expired can only reappear as late data. The
    watermark trails the highest sequence number by ``horizon``. Rows above it are deduplicated from
    state alone, without reading files. Spark would drop the remaining rows as late, so they bypass
    the state store and are deduplicated against the table.
    """
    event_time_ms = F.when(
        F.col(sequence_col).between(1, _MAX_EVENT_TIME), F.col(sequence_col)
    ).otherwise(0)
    timestamped = _deduplicate_arrow_batches(df, df.columns).withColumn(
        "_time", F.timestamp_millis(event_time_ms)
    )
    deduplicated = (
        timestamped.withWatermark("_time", f"{horizon} milliseconds")
        .dropDuplicatesWithinWatermark(df.columns)
        .select(*df.columns, F.lit(True).alias("_first"))
    )
    watermark_key = f"{table.name}.watermark"

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        # Spark's own watermark is derived from the same rows and is never ahead of this one.
        watermark = commit.notes.get(watermark_key, 0)
        is_first = F.col("_first")
        is_late = event_time_ms <= watermark
        with kept(batch):
            max_event_time_ms, has_late_rows = batch.agg(
                F.max(event_time_ms), F.bool_or(is_late)
            ).first()
            new_rows = batch.where(is_first & ~is_late)
            if has_late_rows:
                late_rows = batch.where(~is_first & is_late).distinct()
                new_rows = new_rows.union(commit.unseen(table, late_rows, df.columns))
            commit.append(table, new_rows.drop("_first"))
        commit.notes[watermark_key] = max(watermark, (max_event_time_ms or 0) - horizon)

    combined = deduplicated.union(df.withColumn("_first", F.lit(False)))
    return start(table.name, combined, output, process_batch, every)


def deduplicate_by_sequence(df: DataFrame, sequence_col: str) -> DataFrame:
    """Keep the first row of a stream for each ``sequence_col`` value, however late it arrives.

    The state is a compressed bitmap per block of consecutive sequence numbers, so a complete block
    takes only a few bytes. Each block's rows are also emitted together, so a small batch produces
    few files in a file sink. All columns must have primitive types.
    """
    block_bytes = SEQUENCE_BLOCK_SIZE // 8
    columns = df.columns

    def deduplicate_block(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bitmap = zlib.decompress(state.get[0]) if state.exists else bytes(block_bytes)
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).astype(bool)
        for pdf in pdfs:
            offsets = pdf["_place"]
            yield pdf.loc[~seen[offsets] & ~offsets.duplicated(), columns]
            seen[offsets] = True
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    # Cast to binary so that the pandas conversion cannot round or reject any value.
    binary_cols = [F.col(name).cast("string").cast("binary") for name in columns]
    offset = F.coalesce(F.pmod(sequence_col, SEQUENCE_BLOCK_SIZE), F.lit(0))
    deduplicated = (
        _deduplicate_arrow_batches(df, [sequence_col])
        .select(
            *binary_cols,
            offset.alias("_place"),
            (F.col(sequence_col) - offset).alias("_block"),
        )
        .groupBy("_block")
        .applyInPandasWithState(
            deduplicate_block,
            df.select(binary_cols).schema,
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return deduplicated.select(
        *(F.col(name).cast("string").cast(dtype) for name, dtype in df.dtypes)
    )


def detect_updated_keys(df: DataFrame, key_col: str, sequence_col: str) -> DataFrame:
    """Return the keys whose maximum ``sequence_col`` increased in a batch, for update output mode.

    The state holds two numbers per key: that maximum and the timestamp of the batch that first
    delivered it. If the system clock moves backwards, false positives are possible, but no updated
    key is missed.
    """
    batch_marker = -F.unix_millis(F.current_timestamp())
    versions = df.select(
        key_col, F.struct(sequence_col, batch_marker.alias("batch")).alias("newest")
    )
    latest_versions = versions.groupBy(key_col).agg(F.max("newest").alias("newest"))
    return latest_versions.where(F.col("newest.batch") == batch_marker).select(key_col)


def _deduplicate_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate within each Arrow batch, so that heavily duplicated keys do not cause skew."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema)
