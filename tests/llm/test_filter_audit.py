import random
from collections import Counter
from itertools import permutations
from math import factorial

import pytest

from tests.llm.corpus import to_multiset, run_duckdb_query, table
from tillbook.llm.filter_audit import (
    audit_filter_orders,
    compute_shapley_values,
    evaluate_standard_filters,
)
from tillbook.llm.lattice import Lattice
from tillbook.llm.queries import filter_interactions
from tillbook.llm.statements import FILTER_INTERACTIONS

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FILTER_NAMES = ("failed", "rows", "edge", "step")
FILTER_RESULTS_SCHEMA = ", ".join(
    ["part string", *(f"{name} boolean" for name in ("good", *FILTER_NAMES))]
)
CONSTRAINTS = [(), (("rows", "failed"), ("rows", "step"))]


def allowed_orders(names, constraints):
    orders = permutations(names)
    return [
        order
        for order in orders
        if all(order.index(a) < order.index(b) for a, b in constraints)
    ]


def simulate_filter_orders(rows, orders):
    """Compute expected audit rows for one group by applying the filters in each given order."""
    documents = [
        (good, {n for n, fails in zip(FILTER_NAMES, flags) if fails})
        for _, good, *flags in rows
    ]
    steps, shapley = [], Counter()
    for order in orders:
        remaining = documents
        for step, name in enumerate(order, 1):
            removed = [good for good, failed in remaining if name in failed]
            remaining = [
                (good, failed) for good, failed in remaining if name not in failed
            ]
            redundant = sum(name in failed for _, failed in documents) - len(removed)
            unique = sum(failed == {name} for _, failed in documents)
            counts = (
                len(remaining),
                len(removed),
                redundant,
                unique,
                removed.count(True),
            )
            steps.append((name, ">".join(order), step, *counts))
            shapley[name] += len(removed)
    return [(*counts, shapley[name]) for name, *counts in steps]


@pytest.mark.parametrize("before", CONSTRAINTS)
def test_edge_order_counts_match_enumeration(before):
    lattice = Lattice(FILTER_NAMES, before)
    orders = allowed_orders(FILTER_NAMES, before)
    assert lattice.n_orders == len(orders)
    assert sum(edge.orders for edge in lattice.edges) == len(orders) * len(FILTER_NAMES)
    for edge, actual in zip(lattice.edges, lattice.orders_by_edge()):
        applied = {name for name, bit in lattice.bits.items() if edge.state & bit}
        expected = [
            order for order in orders if set(order[: order.index(edge.name)]) == applied
        ]
        assert sorted(actual) == sorted(expected) and edge.orders == len(expected)


@pytest.mark.parametrize("before", CONSTRAINTS)
def test_audit_matches_simulation_of_every_order(spark, before):
    rng = random.Random(1)
    groups = ["hot", "hot", "", None]
    rows = [
        (rng.choice(groups), *rng.choices([True, False, None], k=5)) for _ in range(300)
    ]
    rows.append(("clean", *[False] * 5))
    audit_df = audit_filter_orders(
        table(spark, rows, FILTER_RESULTS_SCHEMA),
        Lattice(FILTER_NAMES, before),
        ["good"],
        ">",
    )
    assert to_multiset(audit_df) == to_multiset(
        (group, *step)
        for group in {*groups, "clean"}
        for step in simulate_filter_orders(
            [row for row in rows if row[0] == group],
            allowed_orders(FILTER_NAMES, before),
        )
    )


def test_computes_shapley_values_without_enumerating_orders(spark):
    names = [f"f{n}" for n in range(10)]
    rng = random.Random(2)
    rows = [("all", *(rng.random() < 0.2 for _ in names)) for _ in range(100)]
    input_df = table(
        spark, rows, ", ".join(["part string", *(f"{name} boolean" for name in names)])
    )
    lattice = Lattice(names)
    assert lattice.n_orders == factorial(10)
    actual = {
        row["filter"]: row.mean_removed
        for row in compute_shapley_values(input_df, lattice).collect()
    }
    # Each filter that rejects a row is equally likely to run first, so each gets equal credit.
    expected = [sum(1 / sum(row[1:]) for row in rows if row[n]) for n in range(1, 11)]
    assert actual == pytest.approx(dict(zip(names, expected)))
    with pytest.raises(ValueError, match="too many"):
        audit_filter_orders(input_df, lattice)


@pytest.mark.parametrize("given", [("",), ("AA",), ("AB", [("A", "B"), ("B", "A")])])
def test_lattice_rejects_empty_duplicate_or_cyclic_filters(given):
    with pytest.raises(ValueError):
        Lattice(*given)


def test_standard_filters_handle_boundary_values_and_edge_cases(spark):
    def make_text(n_distinct, n_words, separator=" "):
        return separator.join(f"w{n % n_distinct}" for n in range(n_words))

    cases = [
        (1, make_text(100, 100), ""),
        (2, make_text(99, 99), "A"),
        (3, make_text(80, 100, "\x0b"), ""),
        (4, make_text(79, 100), "B"),
        (5, "A" + "é" * 9, "A"),
        (6, "A" + "É" * 8, "AC"),
        (7, make_text(100, 100, "\xa0"), "A"),
        (8, make_text(300_000, 300_000) + "|", "D"),
        (9, None, "A"),
        (10, "", "AE"),
        (1, make_text(100, 100), ""),
        *[(11, make_text(100, 100), "E")] * 2,
        *[(None, make_text(100, 100), "")] * 2,
    ]
    documents = [(n, text, "en" if n == 1 else None) for n, text, _ in cases]
    labels_df = table(
        spark,
        [(1, 1, 0), (1, 0, 1), (2, None, 1), (None, 1, 1), (99, 1, 1)],
        LABELS_SCHEMA,
    )
    assert to_multiset(
        evaluate_standard_filters(table(spark, documents, DOCUMENTS_SCHEMA), labels_df)
    ) == to_multiset(
        (n, "en" * (n == 1), *(name in failed for name in "ABCDE"), n == 1, n in (1, 2))
        for n, _, failed in cases
    )


def test_empty_tables(spark):
    filter_results_df = evaluate_standard_filters(
        table(spark, [], DOCUMENTS_SCHEMA), table(spark, [], LABELS_SCHEMA)
    )
    assert not audit_filter_orders(
        filter_results_df, Lattice("ABCDE"), ["good"]
    ).collect()


def test_query_matches_duckdb(spark, corpus):
    assert to_multiset(filter_interactions(spark, corpus)) == to_multiset(
        run_duckdb_query(corpus, FILTER_INTERACTIONS)
    )
