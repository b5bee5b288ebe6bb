"""Check that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.compare import run_named_query
from tillbook.jobs.extracts import write_registry_filter
from tillbook.operators.sketches import probe_bloom_filter
from tillbook.plans import lookups, reports
from tillbook.sources.output import OutputFolder


@pytest.fixture(params=["messy", "sf0.1"])
def folder(request, messy, samples) -> str:
    return messy if request.param == "messy" else str(samples / request.param)


def test_customer_reach(spark, folder):
    groups = defaultdict(list)
    for row in run_named_query(folder, "identified_tenders"):
        for store in (row["almacen"], None):
            for month in (row["fecha"][:6], None):
                groups[store, month].append(row["customer"])
    reach = reports.approx_customer_reach(spark, folder).collect()
    assert len(reach) == len(groups)
    for row in reach:
        customers = groups[row.almacen, row.month]
        assert row.tender_count == len(customers)
        assert row.customers == pytest.approx(len(set(customers)), rel=0.03)


def test_ticket_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in sorted(
        run_named_query(folder, "ticket_values"), key=lambda row: row["line_total"]
    ):
        groups[row["almacen"]].append(row["line_total"])
        groups[None].append(row["line_total"])
    quantiles = reports.approx_ticket_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(groups)
    for row in quantiles:
        values = groups[row.almacen]
        min_rank = bisect_left(values, row.amount) + 1
        max_rank = bisect_right(values, row.amount)
        tolerance = len(values) / 200 + 1
        assert row.tickets == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percentile / 100
            <= max_rank + tolerance
        )


def test_bloom_filter_has_no_false_negatives(spark, folder):
    eligible = {
        row["document"]: row["eligible"]
        for row in run_named_query(folder, "customer_eligibility")
    }
    results = dict(lookups.registry_membership_filter(spark, folder).collect())
    assert results.keys() == eligible.keys() - {None}
    assert all(matched for document, matched in results.items() if eligible[document])
    ineligible_results = [
        matched for document, matched in results.items() if not eligible[document]
    ]
    assert sum(ineligible_results) <= 0.02 * len(ineligible_results) + 5


@pytest.mark.parametrize("registered", [0, 100_000])
def test_bloom_filter_size_and_false_positive_rate(spark, tmp_path, registered):
    customers_df = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("document")
    )
    is_registered = F.col("id") < registered
    bloom_filter = write_registry_filter(
        customers_df.filter(is_registered), OutputFolder(spark, str(tmp_path))
    )
    matched_df = probe_bloom_filter(customers_df, bloom_filter).filter("maybe_eligible")
    assert matched_df.filter(is_registered).count() == registered
    assert matched_df.filter(~is_registered).count() <= registered / 100
    size_bytes = sum(
        file.stat().st_size for file in tmp_path.rglob("*") if file.is_file()
    )
    assert size_bytes <= 3 * registered + 4096
