"""Check that landed feeds avoid shuffles and that requests prune partitions and row groups."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.messy import DAYS
from tests.support.tables import fiscal_number, scan, tender, write_tables
from tillbook.functions.keys import TICKET_KEY, TicketSelection
from tillbook.operators.refunds import get_linked_sales
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.plans import invoicing
from tillbook.plans.common import read_sales
from tillbook.routines import register_sql
from tillbook.sources.tables import read_table


@pytest.fixture(scope="module")
def landed(spark, messy, tmp_path_factory) -> str:
    """Land all dates in one run, then reload one date with a different number of lots."""
    output = str(tmp_path_factory.mktemp("landed") / "it's here")
    invoicing.land_pos_history(spark, messy, output, buckets=5)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillbook.jobs.land.probe_tickets", lambda feeds: (False, 3))
        invoicing.land_pos_history(spark, messy, output, date=DAYS[0])
    return output


@pytest.fixture(scope="module")
def invoices(spark, messy) -> list[dict]:
    return collect_dicts(invoicing.invoice_json(spark, messy))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the output row count of its first file scan."""
    df.collect()
    first_scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return first_scan.metrics().apply("numOutputRows").value()


def test_invoices_are_built_without_shuffling_feeds(
    spark, messy, landed, invoices, capsys
):
    invoicing.build_invoices(spark, messy, landed=landed).explain()
    plan = capsys.readouterr().out
    assert plan.count("Bucketed: true") == 3
    assert not re.search(r"Exchange hashpartitioning\([^)]*fecha", plan)
    assert_same_rows(invoicing.invoice_json(spark, messy, landed=landed), invoices)


@pytest.mark.parametrize(
    "setting", [(MAX_GROUP_ROWS_SETTING, 2), ("spark.sql.shuffle.partitions", 21)]
)
def test_falls_back_to_shuffle_on_hot_key_or_too_few_buckets(
    spark, messy, landed, invoices, configure, capsys, setting
):
    configure(*setting)
    invoices_df = invoicing.invoice_json(spark, messy, landed=landed)
    invoices_df.explain()
    assert "Bucketed: true" not in capsys.readouterr().out
    assert_same_rows(invoices_df, invoices)


def test_landed_feeds_work_with_auto_broadcast_disabled(
    spark, messy, landed, invoices, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(invoicing.invoice_json(spark, messy, landed=landed), invoices)


def test_request_outcomes_for_incomplete_missing_and_null_dates(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", tenders=[tender()])
    output = str(tmp_path / "landed")
    invoicing.land_pos_history(spark, folder, output)
    outcomes = {"20240315": "incomplete", "20240316": "unknown", None: "bad_request"}
    for date, outcome in outcomes.items():
        response = invoicing.request_invoice(
            spark, folder, date, "02", "7", "42", output
        ).first()
        assert (response.outcome, response.invoice_count, response.json_texto) == (
            outcome,
            0,
            None,
        )


def test_bucket_count_cannot_change(spark, messy, landed):
    with pytest.raises(ValueError, match="5 buckets"):
        invoicing.land_pos_history(spark, messy, landed, buckets=6)


def test_request_skips_row_groups_using_bloom_filters(spark, tmp_path, configure):
    # Each row group spans several tills, so transaction min/max statistics cannot prune it.
    scans = [
        scan(term=str(till), trx=str(trx)) for till in range(100) for trx in range(30)
    ]
    folder = write_tables(tmp_path / "tables", pos_scans=scans)
    output = str(tmp_path / "landed")
    configure("parquet.block.row.count.limit", 100)
    configure("spark.sql.shuffle.partitions", 1)
    invoicing.land_pos_history(spark, folder, output)
    files = Path(output).glob("pos_scans/*/*/*.parquet")
    assert sum(pq.read_metadata(file).num_row_groups for file in files) >= 30

    configure("spark.sql.adaptive.enabled", False)
    for filter_type in ("stats", "dictionary", "columnindex"):
        configure(f"parquet.filter.{filter_type}.enabled", False)
    sales = read_sales(spark, folder, output)
    selection = TicketSelection("20240315", "02", "7", "11")
    keys_df = spark.createDataFrame(
        [("20240315", "02", till, "0011") for till in ("007", "080")], TICKET_KEY
    )
    assert [row.term for row in sales.select(selection).scans.collect()] == ["7"]
    assert count_scanned_rows(sales.select(selection).scans) <= 100
    assert count_scanned_rows(sales.of_tickets(keys_df).scans) <= 200
    configure("parquet.filter.bloom.enabled", False)
    assert count_scanned_rows(sales.select(selection).scans) == len(scans)


def test_bad_requests_are_isolated_and_other_dates_are_pruned(spark, tmp_path):
    request_keys = [
        *(("20240315", "02", till, "42") for till in ("7", "007", "0007")),
        ("20240315", "02", None, "42"),
        (None, None, None, None),
        ("20240315", "02 ", "7", "42"),
        ("../{'*", "02", "7", "42"),
    ]
    columns = ("fecha_venta", "almacen_venta", "terminal_venta", "transaccion_venta")
    folder = write_tables(
        tmp_path / "tables",
        pos_scans=[scan(), scan(fecha_pos="20240316")],
        tenders=[tender()],
        fiscal_numbers=[fiscal_number()],
        stores=[{"numero": "002"}],
        refund_links=[
            dict(zip(columns, key), enlace_id=n) for n, key in enumerate(request_keys)
        ],
    )
    responses = sorted(invoicing.answer_invoice_requests(spark, folder).collect())
    outcomes = ["answered"] * 3 + ["bad_request"] * 2 + ["unknown"] * 2
    assert [response.outcome for response in responses] == outcomes

    output = str(tmp_path / "landed")
    invoicing.land_pos_history(spark, folder, output)
    (other_date_file,) = Path(output).glob("pos_scans/*/*=20240316/*.parquet")
    other_date_file.write_text("deliberately unreadable")
    assert (
        sorted(invoicing.answer_invoice_requests(spark, folder, output).collect())
        == responses
    )
    for index, source in ((0, None), (2, output), (4, output)):
        (single_response,) = invoicing.request_invoice(
            spark, folder, *request_keys[index], source
        ).collect()
        assert single_response[len(TICKET_KEY) :] == responses[index][1:]

    register_sql(
        spark, folder, sales=read_sales(spark, folder, output, date="20240315")
    )
    (invoice,) = spark.sql(
        "SELECT * FROM invoice(?, ?, ?, ?)", args=list(request_keys[0])
    ).collect()
    assert f"[{invoice.document}]" == responses[0].json_texto
