"""Shuffle large numbers of tiny rows by serializing each batch into one payload per bucket.

This avoids Spark's per-row overhead and stores similar values together, so they compress well.
A batch is split into at most ``fan_out`` payloads. With more buckets than that, a payload is first
routed to a range of buckets and repacked there, so payloads stay large at any cluster size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import run_start_mask, chunks
from tillbook.llm.rows import get_shuffle_partitions

PAYLOAD_SCHEMA = "bucket bigint, rows binary"
FAN_OUT = 512
_BYTES_PER_REPACK = 1 << 23


@dataclass(frozen=True)
class BucketPartitioner:
    """Routes rows to ``count`` buckets in one or more shuffle stages."""

    count: int
    fan_out: int = FAN_OUT

    def pack(self, rows: pa.Table) -> pa.Table:
        """Serialize rows to ``PAYLOAD_SCHEMA``, bucketed by the upper half of the 64-bit ``route``."""
        bucket_ids = ((rows["route"].to_numpy() >> 32) % self.count).astype(np.uint32)
        bucketed_rows = rows.drop_columns("route").append_column("bucket", [bucket_ids])
        return _pack_payloads(bucketed_rows, self._spans()[0], self.count)

    def deliver(
        self, payloads: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle payloads (``PAYLOAD_SCHEMA``) by bucket and apply ``func`` to each bucket's rows."""
        num_partitions = get_shuffle_partitions(payloads)
        partition_id = F.expr(f"int(bucket * {num_partitions} div {self.count})")

        def repartition_by_bucket(payloads: DataFrame) -> DataFrame:
            with_partition_id = payloads.withColumn("partition", partition_id)
            return with_partition_id.repartitionById(num_partitions, "partition")

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return func(_unpack_payloads(bucket["rows"]).drop_columns("bucket"))

        for span in self._spans()[1:]:
            sorted_payloads = repartition_by_bucket(payloads).sortWithinPartitions(
                "bucket"
            )
            payloads = sorted_payloads.mapInArrow(
                partial(_repack_payloads, span, self.count), PAYLOAD_SCHEMA
            )
        return (
            repartition_by_bucket(payloads)
            .groupBy("partition", "bucket")
            .applyInArrow(process_bucket, schema)
        )

    def _spans(self) -> list[int]:
        """Return the number of buckets that a payload covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def _pack_payloads(rows: pa.Table, span: int, buckets: int) -> pa.Table:
    """Build one payload per bucket range, choosing its target bucket by the source partition id.

    This spreads each range across tasks and keeps routing deterministic on task retries.
    """
    range_ids = rows["bucket"].to_numpy() // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(run_start_mask(range_ids[order]))
    rows = rows.take(order)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, stop in pairwise([*run_starts.tolist(), len(rows)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows[start:stop])
        payloads.append(sink.getvalue().to_pybytes())
    base_buckets = range_ids[order[run_starts]].astype(np.int64) * span
    target_buckets = base_buckets + TaskContext.get().partitionId() % np.minimum(
        span, buckets - base_buckets
    )
    return pa.table({"bucket": target_buckets, "rows": pa.array(payloads, pa.binary())})


def _unpack_payloads(payloads: pa.Array | pa.ChunkedArray) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = (
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
        for payload in payloads
    )
    return pa.concat_tables(tables).combine_chunks()


def _repack_payloads(
    span: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for payloads in chunks(batches, "rows", _BYTES_PER_REPACK):
        yield from _pack_payloads(
            _unpack_payloads(payloads["rows"]), span, buckets
        ).to_batches()
