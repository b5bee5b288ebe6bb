"""Tests for model accuracy on held-out data, target leakage, and handling of malformed rows."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_named_query,
    ticket_of,
)
from tests.support.messy import DAYS
from tests.support.tables import (
    BAG_PRODUCT_CODE,
    change,
    fiscal_number,
    scan,
    tender,
    write_tables,
)
from tillbook.plans import models
from tillbook.plans.models import TRAINING_CUT_OFF


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


def test_vat_rate_accuracy_exceeds_threshold(spark, samples):
    products = models.predict_vat_rate(spark, str(samples / "sf0.01")).collect()
    sold = [row for row in products if row.charged_rate is not None]
    assert sum(not row.suspect for row in sold) / len(sold) > 0.85
    assert {row.predicted_rate for row in products} <= {
        row.charged_rate for row in sold
    }
    assert all(0 <= row.confidence <= 1 for row in products)


def test_vat_rate_prediction_has_no_target_leakage(spark, tmp_path):
    catalogue = {f"m{n}": "leche entera" for n in range(20)} | {
        f"s{n}": "JABÓN" for n in range(30)
    }
    catalogue |= {
        "probe ": "Leche ÚNICA",
        "unsold": "LECHE",
        "blank": None,
        None: "LECHE",
    }

    def predict(probe_rate: int) -> dict:
        rates = {code: 0 if code[0] == "m" else 19 for code in list(catalogue)[:50]}
        scans = [scan(codigo=code, porcentaje=rate) for code, rate in rates.items()]
        folder = write_tables(
            tmp_path / str(probe_rate),
            pos_scans=[
                *scans,
                scan(codigo="Probe", porcentaje=probe_rate),
                scan(codigo=None),
            ],
            products=[
                {"prd_code": code, "prd_desc": text} for code, text in catalogue.items()
            ],
        )
        return {
            row.product: row for row in models.predict_vat_rate(spark, folder).collect()
        }

    correct, mislabelled = predict(0), predict(8)
    assert len(correct) == 53
    assert (correct["PROBE"].suspect, mislabelled["PROBE"].suspect) == (False, True)
    assert correct["PROBE"].confidence == pytest.approx(mislabelled["PROBE"].confidence)
    assert [
        mislabelled[code].predicted_rate for code in ("PROBE", "UNSOLD", "BLANK")
    ] == [0, 0, 19]


def test_rejection_risk_auc_exceeds_threshold(spark, large):
    scored = models.predict_document_rejection(spark, large).collect()
    positive_scores = np.array([row.risk for row in scored if row.rejected])
    negative_scores = np.array([row.risk for row in scored if not row.rejected])
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.8


def test_later_changes_do_not_affect_rejection_risk(spark, messy, messy_rows, tmp_path):
    first_changes = {}
    for row in sorted(messy_rows["document_changes"], key=lambda row: row["seq"]):
        first_changes.setdefault(row["id_transaccion"], row)
    holdout_ids = {
        key for key, row in first_changes.items() if row["txn_ts"] >= TRAINING_CUT_OFF
    }
    rejections = [
        change(10**7 + key, id_transaccion=key, estado=4, xml_texto="")
        for key in first_changes
    ]
    altered_folder = write_tables(
        tmp_path, document_changes=messy_rows["document_changes"] + rejections
    )

    output = str(tmp_path / "output")
    predictions = sorted(
        models.predict_document_rejection(spark, altered_folder, output).collect()
    )
    assert {row.id_transaccion for row in predictions if row.rejected} == holdout_ids
    for result in (
        models.predict_document_rejection(spark, messy),
        models.score_document_rejection(spark, messy, output, TRAINING_CUT_OFF),
    ):
        risks = [row.risk for row in sorted(result.collect())]
        assert risks == pytest.approx([row.risk for row in predictions])


def test_backdated_change_is_excluded_from_training(spark, tmp_path):
    def predict_risk(status: int) -> float:
        backdated = change(
            2, estado=status, txn_ts=TRAINING_CUT_OFF - timedelta(seconds=1)
        )
        changes = [change(1, txn_ts=TRAINING_CUT_OFF), backdated]
        folder = write_tables(tmp_path / str(status), document_changes=changes)
        return models.predict_document_rejection(spark, folder).first().risk

    assert predict_risk(3) == predict_risk(4) == pytest.approx(0.5)


def test_rejection_risk_defaults_to_half_without_training_data(spark, tmp_path):
    folder = write_tables(tmp_path, document_changes=[change(1)])
    assert models.predict_document_rejection(
        spark, folder
    ).first().risk == pytest.approx(0.5)


def test_forecast_outperforms_mean_baseline(spark, large):
    days = models.forecast_invoice_volume(spark, large).collect()
    error = sum(abs(day.forecast - day.actual) for day in days)
    assert error < 0.8 * sum(abs(day.baseline - day.actual) for day in days)


def test_forecast_has_no_leakage_from_horizon(spark, tmp_path):
    def make_fiscal_numbers(store: str, day: str, ticket_count: int) -> list[dict]:
        sale = {"almacen_pos": store, "fecha_pos": day}
        return [
            fiscal_number(nro_transaccion=str(trx), **sale)
            for trx in range(ticket_count)
        ] * 2

    def run_forecast(horizon_tickets: int) -> dict:
        rows = make_fiscal_numbers("01", "20240317", 56) + make_fiscal_numbers(
            "01", "20240218", 9
        )
        rows += make_fiscal_numbers("closed", "20230101", 5) + make_fiscal_numbers(
            "01", "20240431", 5
        )
        rows += make_fiscal_numbers(
            "01", "20240331", horizon_tickets
        ) + make_fiscal_numbers("new", "20240318", horizon_tickets)
        folder = write_tables(tmp_path / str(horizon_tickets), fiscal_numbers=rows)
        days = models.forecast_invoice_volume(spark, folder).collect()
        return {(day.almacen, day.day): day for day in days}

    low_volume = run_forecast(1)
    high_volume = run_forecast(90)
    horizon = [date(2024, 3, 18) + timedelta(days=n) for n in range(14)]
    assert low_volume.keys() == {
        (store, day) for store in ("01", "closed") for day in horizon
    }
    assert all(
        low_volume[key].forecast == high_volume[key].forecast >= 0 for key in low_volume
    )
    assert high_volume["01", horizon[-1]][2:4] == (90, 2.0)
    assert high_volume["closed", horizon[0]][2:] == (0, 0.0, 0.0)


def test_upcoming_forecast_matches_backtest(spark, tmp_path):
    def write_history(days: int) -> str:
        rows = [
            fiscal_number(fecha_pos=f"202403{day:02}", nro_transaccion=str(trx))
            for day in range(1, days + 1)
            for trx in range(1 + day % 7)
        ]
        return write_tables(tmp_path / str(days), fiscal_numbers=[*rows, {}])

    backtest_df = models.forecast_invoice_volume(spark, write_history(31)).drop(
        "actual"
    )
    assert_same_rows(
        models.upcoming_invoice_volume(spark, write_history(17)),
        collect_dicts(backtest_df),
    )


def test_segments_are_compact_and_ordered_by_spend(spark, samples):
    customers = models.customer_segments(spark, str(samples / "sf0.01")).collect()
    features = np.log1p(
        [[max(float(value), 0) for value in row[1:4]] for row in customers]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in customers])
    clusters = [features[segments == segment] for segment in range(5)]
    assert (
        sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        < 0.4 * features.size
    )
    mean_spends = [cluster[:, 2].mean() for cluster in clusters]
    assert mean_spends == sorted(mean_spends)


def test_customer_rfm_features(spark, messy):
    tenders_by_customer = defaultdict(list)
    for row in run_named_query(messy, "identified_tenders"):
        if row["fecha"] in DAYS:
            tenders_by_customer[row["customer"]].append(
                row | {"day": datetime.strptime(row["fecha"], "%Y%m%d")}
            )
    latest_day = max(
        row["day"] for rows in tenders_by_customer.values() for row in rows
    )
    expected = [
        {
            "customer": customer,
            "recency_days": (latest_day - max(row["day"] for row in rows)).days,
            "tickets": len(set(map(ticket_of, rows))),
            "spend": sum(row["valor"] or Decimal(0) for row in rows),
        }
        for customer, rows in tenders_by_customer.items()
    ]
    assert_same_rows(models.customer_segments(spark, messy).drop("segment"), expected)


@pytest.mark.parametrize("customers", [0, 3])
def test_identical_customers_share_a_segment(spark, tmp_path, customers):
    tenders = [tender(numero_cliente=f"1{n}") for n in range(customers)]
    segments_df = models.customer_segments(
        spark, write_tables(tmp_path, tenders=tenders)
    )
    assert [row.segment for row in segments_df.collect()] == [0] * customers


def test_frequent_itemsets_match_brute_force_counts(spark, messy):
    baskets = defaultdict(set)
    for line in run_named_query(messy, "consolidate_lines"):
        if line["neto"] > 0 and line["codigo"] not in (None, BAG_PRODUCT_CODE):
            baskets[ticket_of(line)].add(line["codigo"])
    counts = Counter(
        subset
        for basket in baskets.values()
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    expected = [
        {
            "items": list(items),
            "item_count": len(items),
            "baskets": n,
            "support": n / len(baskets),
        }
        for items, n in counts.items()
        if n >= 5
    ]
    assert max(row["item_count"] for row in expected) > 2
    assert_same_rows(models.frequent_baskets(spark, messy), expected)


def test_large_basket_of_frequent_items_is_not_truncated(spark, tmp_path):
    # Each product is on the large ticket and four small ones. No pair shares two of the small ones.
    grid_size = 53
    products = [(x, y) for x in range(grid_size) for y in range(grid_size)]
    scans = [
        scan(codigo=f"{x}-{y}", term=str(slope), trx=str((y + slope * x) % grid_size))
        for slope in range(4)
        for x, y in products
    ]
    scans += [scan(codigo=f"{x}-{y}", term="9") for x, y in products]
    scans += [
        scan(codigo=code, term="8", trx=str(n))
        for n in range(4)
        for code in ("0-0", "0-1")
    ]
    itemsets = models.frequent_baskets(
        spark, write_tables(tmp_path, pos_scans=scans)
    ).collect()
    assert [(row["items"], row.baskets) for row in itemsets] == [(["0-0", "0-1"], 5)]


def test_anomalous_days_rank_first(spark, tmp_path):
    scans, tenders = [], []
    for day in range(1, 21):
        for trx in range(40):
            key = {
                "fecha_pos": f"202403{day:02}",
                "trx": str(trx),
                "transaccion": str(trx),
            }
            is_marked_down = trx < (15 if day == 7 else 1)
            is_underpaid = trx < (8 if day == 12 else 0)
            scans.append(scan(descuento=6000 if is_marked_down else 0, **key))
            tenders.append(tender(valor=5000 if is_underpaid else 11900, **key))
    folder = write_tables(tmp_path, pos_scans=scans, tenders=tenders)
    ranked = models.till_anomaly_scores(spark, folder).orderBy("position").collect()
    # Observed vs. expected from the other days: 8 vs. 0.026 mismatches, 15 vs. 1.025 markdowns.
    assert [(day.fecha, day.main_signal, round(day.score)) for day in ranked[:3]] == [
        ("20240312", "mismatches", 38),
        ("20240307", "markdowns", 26),
        ("20240301", None, 0),
    ]


def test_every_till_day_gets_a_finite_score(spark, messy):
    days = models.till_anomaly_scores(spark, messy).collect()
    tickets = map(ticket_of, run_named_query(messy, "mandate_totals"))
    assert {day[:3] for day in days} == {ticket[:3] for ticket in tickets}
    assert all(0 <= day.score < np.inf for day in days)
