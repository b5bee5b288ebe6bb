"""Check that skew handling distributes hot keys across tasks without changing results."""

import json
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.tables import fiscal_number, scan, tender, write_tables
from tillbook.operators import long_tickets
from tillbook.operators.components import connected_components
from tillbook.operators.joins import broadcast_if_small, join_lookup
from tillbook.operators.ordering import OrderedGroups, with_sequence_number
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING, has_hot_key
from tillbook.operators.tickets import build_ticket_slices
from tillbook.plans import invoicing, steps, streams
from tillbook.routines import register_sql
from tillbook.sources.output import OutputFolder
from tillbook.sources.tables import PointOfSale
from tillbook.streaming.invoices import read_live_invoices


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half null keys, a third key 0, and the rest in small groups."""
    row_id = F.col("id")
    key = F.when(row_id % 6 < 2, 0).when(row_id % 6 == 2, row_id % 101 + 1)
    return spark.range(6000).select(
        key.alias("key"), (row_id * 7919 % 6000).alias("rank")
    )


def test_sliced_groups_match_window_functions(skewed, configure):
    configure(MAX_GROUP_ROWS_SETTING, 100)
    groups = OrderedGroups.of(skewed, ["key"], ["rank"])
    window = Window.partitionBy("key").orderBy("rank")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window).alias("place"),
        F.sum("rank").over(window).alias("sum"),
        F.lag(F.struct("rank")).over(window).alias("before"),
        F.lead(F.struct("rank")).over(window).alias("after"),
    )
    summed = groups.numbered("place").running_sum("sum", F.col("rank"))
    assert_same_rows(
        summed.previous("before", "rank").following("after", "rank").rows(),
        collect_dicts(expected_df),
    )
    partition_sizes_df = groups.rows().groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 1200


def test_skew_thresholds_do_not_change_invoices(spark, messy, configure, monkeypatch):
    expected_rows = collect_dicts(invoicing.invoice_json(spark, messy))
    configure(MAX_GROUP_ROWS_SETTING, 2)
    monkeypatch.setattr(long_tickets, "SLICE_LINES", 3)
    assert_same_rows(invoicing.invoice_json(spark, messy), expected_rows)


def test_sql_slices_tickets_oversized_in_any_feed(spark, tmp_path, monkeypatch):
    # The first ticket's two halves cancel out, but each partial sum overflows the amount type.
    large_amounts = [{"neto": 9 * 10**13}] * 600 + [{"neto": -9 * 10**13}] * 600
    folder = write_tables(
        tmp_path,
        pos_scans=[
            *(
                scan(trx="1", remision=f"{n:04}", **amounts)
                for n, amounts in enumerate(large_amounts)
            ),
            *(
                scan(trx="1", codigo=None, indicat3=kind, rec1=kind)
                for kind in (None, "40", "09")
            ),
            *(scan(trx=trx) for trx in "23"),
        ],
        tenders=[
            *(
                tender(transaccion="2", numero_cliente=str(n), valor=n)
                for n in range(600)
            ),
            *(tender(transaccion=trx, medio_pago="81") for trx in "123"),
        ],
        fiscal_numbers=[
            *(
                fiscal_number(nro_transaccion="3", consecutivo_fiscal=str(n))
                for n in range(600)
            ),
            *(fiscal_number(nro_transaccion=trx) for trx in "1233"),
        ],
        stores=[{"numero": "002"}],
    )
    monkeypatch.setattr(long_tickets, "SLICE_LINES", 25)
    sales = PointOfSale.read(spark, folder).narrowed(
        lambda feed: feed.withColumn("lot", F.lit(0))
    )
    slices = build_ticket_slices(sales).collect()
    for trx, column in zip(("0001", "0002", "0003"), ("lines", "headers", "numbers")):
        sizes = [len(row[column]) for row in slices if row.trx == trx]
        assert max(sizes) < sum(sizes) / 3

    register_sql(spark, folder)
    invoices = spark.sql("SELECT * FROM invoice()").collect()
    expected_rows = invoicing.invoice_json(spark, folder).collect()
    assert len(expected_rows) == 3
    for ticket in expected_rows:
        payloads = [row.document for row in invoices if row.trx == ticket.trx]
        assert json.loads(ticket.json_texto) == [
            json.loads(payload) for payload in payloads
        ]


def select_line_counts(df, json_column: str, path: str = "$[0].lines"):
    return df.select(F.json_array_length(F.get_json_object(json_column, path)))


def line_counts_from_document_table(spark, folder: str, output: str):
    return select_line_counts(
        steps.write_json_documents(spark, folder, output), "json_texto"
    )


def line_counts_from_stream(spark, folder: str, output: str):
    streams.stream_invoices(spark, folder, output)
    return select_line_counts(
        read_live_invoices(OutputFolder(spark, output)), "json_texto"
    )


def line_counts_from_nested_table(spark, folder: str, output: str):
    return invoicing.nested_invoice_table(spark, folder, output).select(F.size("lines"))


def line_counts_from_lookup(spark, folder: str, output: str):
    return select_line_counts(
        invoicing.find_invoices(spark, folder), "document", "$.lines"
    )


def line_counts_from_sql(spark, folder: str, output: str):
    register_sql(spark, folder)
    return select_line_counts(
        spark.sql("SELECT * FROM invoice()"), "document", "$.lines"
    )


def test_header_and_fiscal_number_fanout_is_stored_as_one_document(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        pos_scans=[scan()],
        tenders=[tender(numero_cliente=f"1{n}") for n in range(224)],
        fiscal_numbers=[fiscal_number(consecutivo_fiscal=str(n)) for n in range(224)],
        stores=[{"numero": "002"}],
    )
    (stored_row,) = invoicing.store_json_invoices(spark, folder).collect()
    assert stored_row.invoice_count == 224 * 224


def test_has_hot_key_distinguishes_skew_from_large_uniform_groups(spark, configure):
    configure(MAX_GROUP_ROWS_SETTING, 20_000)
    df = spark.range(400_000)
    assert not has_hot_key(df.select((F.col("id") % 100).alias("key")), ["key"])
    assert has_hot_key(df.select(F.greatest("id", F.lit(20_000)).alias("key")), ["key"])


def test_sequence_numbers_are_consecutive(skewed):
    ordered_df = with_sequence_number(skewed, "serial", after=2**40, order=["rank"])
    assert ordered_df.filter(F.col("serial") != F.col("rank") + 2**40 + 1).isEmpty()
    with_empty_partitions = with_sequence_number(
        skewed.repartition(300, "key"), "serial", after=0
    )
    assert sorted(row.serial for row in with_empty_partitions.collect()) == list(
        range(1, 6001)
    )


def test_join_to_own_aggregate_uses_aqe_skew_join(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 80_000, numPartitions=8).withColumn("key", key)
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 80_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_only_small_tables_get_broadcast_hint(skewed):
    assert broadcast_if_small(skewed, limit_bytes=1000) is skewed
    assert broadcast_if_small(skewed) is not skewed


def test_connected_components_of_chain_ring_and_hub(spark, configure):
    # Tiny Arrow batches leave nearly all the work to the star contraction steps.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    nodes = [f"{number:03}" for number in Random(5).sample(range(1000), 160)]
    chain = nodes[:70]
    ring = nodes[70:100]
    hub = nodes[100:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((max(hub), node) for node in hub),
        *zip(chain[1:], chain),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert sorted(roots_df.collect()) == sorted(
        (node, min(group))
        for group in (chain, ring, hub)
        for node in group
        if node != min(group)
    )
