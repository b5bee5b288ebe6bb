"""Properties of the physical plans that must hold for the jobs to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_same_rows, run_named_query
from tests.support.tables import write_tables
from tillbook.operators.joins import is_over_broadcast_threshold
from tillbook.plans import blocks, documents, invoicing, lookups, models, reports, steps
from tillbook.routines import register_sql
from tillbook.sources.scratch import shared_folder
from tillbook.sources.tables import LOOKUP_TABLES, read_table


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_invoices_read_each_table_once_without_python_udfs(spark, sample, plan_of):
    plan = plan_of(invoicing.invoice_json(spark, sample))
    assert plan.count("FileScan") == 6
    # Each feed is shuffled once, by date and bucket.
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*fecha[^)]*)\)", plan)
    assert sorted(keys.count("#") for keys in shuffles) == [2, 2, 2]
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_line_validation_and_numbering_avoid_higher_order_functions(
    spark, messy, plan_of, configure
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    plan = plan_of(invoicing.build_invoices(spark, messy))
    assert not re.search(r"(exists|transform)\(detail#", plan)
    assert not re.search(r"Filter .*lambdafunction", plan)


@pytest.mark.parametrize(
    "query",
    [invoicing.ticket_exceptions, blocks.mandate_totals, blocks.monetary_totals],
)
def test_flat_totals_read_scans_and_tenders_once(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample))
    assert plan.count("pos_scans.parquet") == plan.count("tenders.parquet") == 1


def test_sql_aggregates_scans_by_line_before_grouping_by_ticket(spark, sample, plan_of):
    register_sql(spark, sample)
    plan = plan_of(spark.sql("SELECT * FROM invoice('20230209')"))
    assert re.search(r"Exchange hashpartitioning\([^)]*codigo", plan)


def test_large_catalogue_is_pruned_and_lines_are_shuffled_once(
    spark, messy_rows, tmp_path, plan_of, configure
):
    unsold = [
        {"prd_code": f"unsold{n}", "prd_desc": f"{n * 7919:x}"} for n in range(50_000)
    ]
    folder = write_tables(
        tmp_path, **messy_rows | {"products": messy_rows["products"] + unsold}
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert is_over_broadcast_threshold(read_table(spark, folder, "products"))
    enriched_df = steps.describe_products(spark, folder)
    assert plan_of(enriched_df).count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan_of(invoicing.invoice_json(spark, folder))
    assert_same_rows(enriched_df, run_named_query(folder, "describe_products"))


def test_request_filters_are_pushed_down_to_every_feed_scan(spark, sample, plan_of):
    register_sql(spark, sample)
    sql_df = spark.sql("SELECT * FROM invoice('20230209', '01', '1', '11')")
    # The SQL version rereads the scan keys to compute slice boundaries for large tickets.
    for result, feed_reads in (
        (invoicing.invoice_for_ticket(spark, sample), 3),
        (sql_df, 4),
    ):
        plan = plan_of(result)
        assert plan.count("FileScan") == feed_reads + len(LOOKUP_TABLES)
        assert plan.count("EqualTo(fecha_pos,20230209)") == feed_reads
        assert plan.count("EqualTo(almacen_pos,01)") == feed_reads


@pytest.mark.parametrize(
    "query",
    [
        documents.document_reconciliation,
        documents.uninvoiced_tickets,
        documents.daily_status_backlog,
    ],
)
def test_unused_payload_columns_are_pruned(spark, sample, plan_of, query):
    assert "_texto" not in plan_of(query(spark, sample))


@pytest.mark.parametrize(
    "query", [documents.validate_documents, documents.xml_amount_reconciliation]
)
def test_payloads_are_parsed_once(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample))
    assert len(re.findall(r"well_formed\(|invoice_fields\(", plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        invoicing.ticket_exceptions,
        blocks.monetary_totals,
        blocks.invoice_attributes,
        lookups.sql_entry_points,
        lookups.customer_eligibility,
        documents.duplicate_documents,
        reports.authorisation_usage,
        reports.audit_ticket_sample,
        reports.top_discounted_products,
        models.predict_vat_rate,
    ],
)
def test_plans_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, sample, plan_of, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Broadcast|Cartesian|BatchEvalPython", plan_of(query(spark, sample))
    )


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    def make_fake_session(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_fake_session("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_fake_session(master, {}))
