"""Runs streaming queries that commit each micro-batch to an output folder exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.sources.output import Commit, OutputFolder, Table
from tillbook.sources.scratch import staging_scope


def start(
    name: str,
    rows: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, Commit], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, or with ``availableNow`` if it is unset.

    The batch ID is committed together with the writes from ``process_batch``, so a batch that Spark
    replays after a restart is detected and skipped. Staged data is cleaned up after each batch.
    """
    last_batch_key = f"{name}.last_batch"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= output.snapshot().notes.get(last_batch_key, -1):
            # A stateful query updates its state only if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        spark = output.spark
        with _inherit_adaptive_execution(spark, batch), staging_scope(
            spark
        ), output.commit() as commit:
            process_batch(batch, commit)
            commit.notes[last_batch_key] = batch_id

    return (
        _build_stream_writer(name, rows, output, every)
        .outputMode(mode)
        .foreachBatch(process_batch_once)
        .start()
    )


def start_file_sink(
    name: str, rows: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Like ``start``, but write append-only rows to a subfolder using Spark's file sink.

    The sink tracks committed files in its own metadata log, which ``spark.read`` respects.
    """
    return (
        _build_stream_writer(name, rows, output, every)
        .format("parquet")
        .start(output.path(name))
    )


def _build_stream_writer(
    name: str, rows: DataFrame, output: OutputFolder, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = output.path(f"_streams/{name}")
    return rows.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


@contextmanager
def _inherit_adaptive_execution(
    spark: SparkSession, batch: DataFrame
) -> Iterator[None]:
    """Temporarily apply the adaptive query execution (AQE) setting of ``spark`` to the batch.

    Spark disables AQE for stateful queries, but it is safe to use on a micro-batch's output.
    """
    batch_conf = batch.sparkSession.conf
    conf_key = "spark.sql.adaptive.enabled"
    original_value = batch_conf.get(conf_key)
    batch_conf.set(conf_key, spark.conf.get(conf_key))
    try:
        yield
    finally:
        batch_conf.set(conf_key, original_value)


def start_appending(
    table: Table,
    rows: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that appends each batch to ``table``. See ``start``."""
    return start(
        table.name,
        rows,
        output,
        lambda batch, commit: commit.append(table, batch),
        every,
        mode,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the rest."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block.

    The cache is materialised eagerly so that Spark plans joins using its actual size. Partitions
    lost to an executor failure are recomputed.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
