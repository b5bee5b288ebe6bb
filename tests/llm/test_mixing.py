from bisect import bisect_left
from collections import Counter
from fractions import Fraction
from itertools import accumulate, count
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, edge_case_documents, table
from tillbook.llm.mixing import (
    OTHER_SOURCES,
    compute_capped_weights,
    mix_sources,
    assign_period_slots,
    schedule_sources,
    filter_selected_rows,
    compute_source_cap,
)
from tillbook.llm.queries import source_mixture
from tillbook.llm.slots import compute_period, build_slot_table

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"books": 30, "web": 50, "banned": 0, OTHER_SOURCES: 20}


def simulate_edf_schedule(weights):
    """Yield (stream, block, release, deadline) per slot indefinitely, earliest deadline first."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    next_block = [0] * len(weights)
    for slot in count():
        windows = [
            (floor(n / share), ceil((n + 1) / share))
            for n, share in zip(next_block, shares)
        ]
        _, stream = min(
            (deadline, n)
            for n, (release, deadline) in enumerate(windows)
            if release <= slot
        )
        yield stream, next_block[stream], *windows[stream]
        next_block[stream] += 1


def find_max_source_cap(sizes, percent):
    """Binary search for the largest cap that keeps each source within `percent` of the capped total."""

    def is_too_high(cap):
        return 100 * cap > percent * sum(min(size, cap) for size in sizes)

    return bisect_left(range(max(sizes) + 1), True, key=is_too_high) - 1


def documents():
    sources = ["web", "web", "web", "books", "books", "code", None, "banned"]
    regular_rows = [(n, "x" * (n * 37 % 90), sources[n % 8]) for n in range(400)]
    return regular_rows + [
        (doc_id, text, "web") for doc_id, text in edge_case_documents()
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(weights):
    slots = assign_period_slots(weights)
    period = sum(weights)
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    for weight, source_slots in zip(weights, slots):
        for time in range(period + 1):
            assert (
                abs(
                    sum(slot < time for slot in source_slots)
                    - Fraction(weight * time, period)
                )
                < 1
            )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 300) | st.integers(1, 5000), min_size=1, max_size=15))
def test_source_cap_is_exact_above_min_retention_and_relaxes_smoothly(sizes):
    def effective_cap(sizes):
        return min(
            compute_source_cap(sorted(sizes, reverse=True)[:7], sum(sizes), 0.15, 0.25),
            max(sizes),
        )

    exact_cap = find_max_source_cap(sizes, 15)
    if sum(min(size, exact_cap) for size in sizes) >= sum(sizes) / 4:
        assert effective_cap(sizes) == exact_cap
    if sum(min(size, exact_cap + 1) for size in sizes) <= sum(sizes) / 8:
        assert effective_cap(sizes) == max(sizes)
    # One extra character adds up to 10 to the mixture, and the cap relaxes over 1/8 of the corpus.
    assert abs(effective_cap([*sizes, 1]) - effective_cap(sizes)) <= 10 * 8 + 2


@pytest.mark.parametrize("strays", [[4095], [4096], [4096] * 8])
def test_tiny_sources_do_not_cause_downsampling_of_two_large_sources(
    spark, side_by_side, strays
):
    def check(strays):
        rows = [(n, "x" * 4000, "ab"[n % 2]) for n in range(1000)]
        rows += [(-n, "x" * size, f"stray{n}") for n, size in enumerate(strays, 1)]
        df = table(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
        assert schedule_sources(df, compute_capped_weights(df)).filter(
            "selected"
        ).count() == len(rows)

    side_by_side(check)


def test_filters_selected_rows_without_shuffle(spark, capsys):
    rows = [
        (n // 3, "x" * 70, [None, "a", "b", "unweighted"][n // 3 % 4])
        for n in range(240)
    ]
    df = table(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    weights_df = spark.createDataFrame(
        [(None, 1000), ("a", 300), ("b", 10**9)], ["source", "weight"]
    )
    schedule_df = schedule_sources(df, weights_df, 100, seed=5)
    selected_df = filter_selected_rows(df, schedule_df, seed=5)
    selected_df.explain()
    assert (
        "hashpartitioning" not in capsys.readouterr().out
        and selected_df.columns == df.columns
    )
    assert to_multiset(selected_df.select("doc_id")) == to_multiset(
        schedule_df.filter("selected").select("doc_id")
    )
    assert Counter(row.source for row in selected_df.collect()) == {
        None: 12,
        "a": 3,
        "b": 60,
    }


def test_schedule_matches_edf_simulation(spark):
    rows = schedule_sources(
        table(spark, documents(), DOCUMENTS_WITH_SOURCE_SCHEMA), WEIGHTS, 100
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_chars, row.source) for row in rows
    ) == to_multiset(
        (doc_id, len(text or ""), source) for doc_id, text, source in documents()
    )
    assert {row[4:] for row in rows if row.source == "banned"} == {(*[None] * 5, False)}

    stream_sources = (["books"], ["web"], ["code", None])
    streams = [
        [row for row in rows if row.source in sources] for sources in stream_sources
    ]
    steps = zip(range(9000), simulate_edf_schedule([30, 50, 20]))
    expected = {
        (stream, block): (*window, slot) for slot, (stream, block, *window) in steps
    }
    sizes = [sum(row.n_chars for row in stream_rows) for stream_rows in streams]
    end_slot = min(
        expected[stream, ceil(size / 100)][2] for stream, size in enumerate(sizes)
    )
    for stream, stream_rows in enumerate(streams):
        stream_rows.sort(key=lambda row: (row.start, row.n_chars))
        assert [row.start for row in stream_rows] == [
            0,
            *accumulate(row.n_chars for row in stream_rows[:-1]),
        ]
        for row in stream_rows:
            assert row.block == row.start // 100
            assert (row.release, row.deadline, row.slot) == expected[stream, row.block]
            assert row.release <= row.slot < row.deadline and row.selected == (
                row.slot < end_slot
            )


def test_mixture_follows_schedule_order_regardless_of_partitioning(spark, configure):
    df = table(spark, documents()[:400], DOCUMENTS_WITH_SOURCE_SCHEMA).filter(
        "text != ''"
    )
    schedule = schedule_sources(df, WEIGHTS, 100).filter("selected").collect()
    configure("spark.sql.shuffle.partitions", 3)
    mixed_df = mix_sources(df.repartition(5), WEIGHTS, 100)
    assert mixed_df.columns == df.columns
    sorted_schedule = sorted(schedule, key=lambda row: (row.slot, row.start))
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in sorted_schedule
    ]


def test_tiny_sources_get_individual_weights_and_do_not_truncate_mixture(spark):
    rows = [(n, "x" * 100, "abbbbbcdef"[n % 10]) for n in range(2000)]
    df = table(
        spark,
        [*rows, (-1, "x" * 30, "tiny"), (-2, "x" * 30, None)],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    weights_df = compute_capped_weights(df, max_share=0.2)
    weights = dict(weights_df.collect())
    assert weights.keys() == {*"abcdef", "tiny", None} and weights["b"] == 0.2 * sum(
        weights.values()
    )
    source_counts = Counter(
        row.source for row in mix_sources(df, weights_df, 100).collect()
    )
    assert source_counts["b"] == 251 and all(
        source_counts[source] == 200 for source in "acdef"
    )
    assert source_counts["tiny"] == source_counts[None] == 1


@pytest.mark.parametrize("block_chars", [100, 4096])
def test_downsamples_only_dominant_source_among_many_small_sources(spark, block_chars):
    rows = [(n, "x" * 100, "hot" if n < 1000 else f"s{n % 1000}") for n in range(3000)]
    df = table(
        spark,
        [*rows, *((-n, "x" * 100, "mid") for n in range(1, 31))],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    schedule = schedule_sources(df, compute_capped_weights(df), block_chars).collect()
    assert len(schedule) == 3030 and all(
        row.selected for row in schedule if row.source != "hot"
    )
    selected_sources = [row.source for row in schedule if row.selected]
    assert (
        100 * abs(selected_sources.count("hot") - 0.15 * len(selected_sources))
        <= block_chars
    )
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    assert len({row.slot for row in schedule}) == len(
        {(row.source, row.block) for row in schedule}
    )


def test_schedule_with_dataframe_weights_matches_edf_simulation(spark):
    sizes = {None: 1, "z": 1, "b": 7, "c": 7, "d": 7, "a": 17, "hot": 60}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    df = table(
        spark,
        [(n, "x" * 10, source) for n, source in enumerate(sources)],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    steps = zip(range(400), simulate_edf_schedule([1, 1, 7, 7, 7, 8, 8]))
    expected = {
        (stream, block): (*window, slot) for slot, (stream, block, *window) in steps
    }
    rows = schedule_sources(df, compute_capped_weights(df, max_share=0.2), 10).collect()
    assert sorted(row.slot for row in rows if row.selected) == list(range(39))
    for row in rows:
        stream = list(sizes).index(row.source)
        assert (row.release, row.deadline, row.slot) == expected[stream, row.block]


@pytest.mark.parametrize("span_per_group", [1, 7, 1000])
def test_slot_table_is_independent_of_span_size(spark, span_per_group):
    groups = [(1, 9), (2, 1), (5, 4), (13, 2), (31, 1), (90, 1)]
    sources = [
        (weight, group_size, n)
        for weight, group_size in groups
        for n in range(group_size)
    ]
    steps = zip(
        range(compute_period(groups)),
        simulate_edf_schedule([weight for weight, *_ in sources]),
    )
    assignments = [
        (slot, block, *sources[stream]) for slot, (stream, block, *_) in steps
    ]
    assert to_multiset(build_slot_table(spark, groups, span_per_group)) == to_multiset(
        (weight, block * group_size + n, slot)
        for slot, block, weight, group_size, n in assignments
    )


@pytest.mark.parametrize("n_sources", [2, 10])
def test_negligible_source_is_selected_without_downsampling_others(spark, n_sources):
    rows = [(n, "x" * 4096, f"s{n % n_sources}") for n in range(200)]
    df = table(spark, [*rows, (-1, "x" * 5, None)], DOCUMENTS_WITH_SOURCE_SCHEMA)
    schedule = schedule_sources(df, compute_capped_weights(df)).collect()
    assert len(schedule) == 201 and all(row.selected for row in schedule)
    assert all(row.release <= row.slot < row.deadline for row in schedule)


def test_retains_empty_texts_and_sources_with_only_empty_texts(spark):
    rows = [(n, "x" * 100 * (n < 10), f"s{n % 10}") for n in range(100)]
    df = table(
        spark,
        [*rows, (-1, "", "blank"), (-2, None, None)],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    assert to_multiset(mix_sources(df, compute_capped_weights(df), 100)) == to_multiset(
        df
    )


def test_handles_empty_input_and_source_without_documents(spark):
    empty_df = table(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA)
    assert not mix_sources(empty_df, compute_capped_weights(empty_df)).collect()
    df = table(
        spark, [(n, "x" * 10, "b") for n in range(9)], DOCUMENTS_WITH_SOURCE_SCHEMA
    )
    assert mix_sources(df, {"b": 3, "c": 1}, 10).count() == 3


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": 1, "b": 10**6}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        schedule_sources(table(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA), weights)


def test_source_mixture_query_selects_rows_within_source_quota(
    spark, corpus, corpus_texts
):
    rows = source_mixture(spark, corpus).collect()
    assert to_multiset((r.doc_id, r.n_chars) for r in rows) == to_multiset(
        (n, len(text)) for n, text in corpus_texts
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    sizes = Counter()
    selected_chars = Counter()
    end_offsets = {}
    for row in sorted(rows, key=lambda row: row.draw):
        sizes[row.source] += row.n_chars
        selected_chars[row.source] += row.n_chars * row.selected
        end_offsets[row.doc_id] = sizes[row.source]
    quota = ceil(find_max_source_cap(sizes.values(), 15) / 4096) * 4096
    assert all(row.selected == (end_offsets[row.doc_id] <= quota) for row in rows)
    assert max(selected_chars.values()) <= 0.15 * selected_chars.total() + 4096
