import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import to_multiset, edge_case_documents, generate_text, table
from tillbook.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    flag_contaminated,
)
from tillbook.llm.queries import benchmark_contamination
from tillbook.llm.seeds import SpacedSeeds

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def max_window_matches(doc_words, item_words):
    """Return the maximum number of matching words in any 13-word window, over all alignments."""
    positions_by_word = {}
    for item_pos, word in enumerate(item_words):
        positions_by_word.setdefault(word, []).append(item_pos)
    diagonals = {}
    for doc_pos, word in enumerate(doc_words):
        for item_pos in positions_by_word.get(word, ()):
            diagonals.setdefault(doc_pos - item_pos, []).append(item_pos)
    match_counts = (
        sum(0 <= b - a < 13 for b in hits) for hits in diagonals.values() for a in hits
    )
    return max(match_counts, default=0)


def brute_force_contamination(documents, items):
    for doc_id, text in documents:
        scores = [
            (-n_matches, item_id)
            for item_id, item in items
            if (item_words := tokenize_words(item))
            and (n_matches := max_window_matches(tokenize_words(text), item_words))
            >= min(10, len(item_words))
        ]
        negated_matches, best_item_id = min(scores, default=(0, None))
        yield doc_id, bool(scores), len(scores), best_item_id, -negated_matches


def test_contamination_flags_match_brute_force(spark):
    rng = random.Random(1)
    items = [
        (n, generate_text(100 + n, size))
        for n, size in enumerate([3, 6, 9, 11, 13, 14, 30, 60])
    ]
    items += [(20, None), (21, ""), (22, items[6][1])]
    documents = edge_case_documents()
    for doc_id in range(300):
        words = rng.choice(items[:8])[1].split()[rng.choice([0, 0, 2, 9]) :]
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.5])
        leak = " ".join(
            "other" if rng.random() < substitution_rate else word for word in words
        )
        padding = [
            generate_text(doc_id * 2 + side + 500, rng.choice([0, 20]))
            for side in (0, 1)
        ]
        documents.append((doc_id, f" {leak} ".join(padding)))
    documents += [
        (None, items[7][1]),
        (400, f"{generate_text(7, 30_000)} {items[7][1]}"),
    ]

    expected = to_multiset(brute_force_contamination(documents, items))
    assert {row[4] for row in expected} >= {0, 3, 6, 9, 10, 11, 12, 13}
    assert (
        to_multiset(
            flag_contaminated(
                table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
            )
        )
        == expected
    )


def test_match_allows_three_substitutions_but_not_four(spark):
    item = "a b c d e f g h i j k l m"
    documents = [
        (1, "“A” b, c! X e f g X i j X l M…"),
        (2, "a b c X e f g X i j X l X"),
        (2, item),
        (3, "a b c d e f INSERTED g h i j k l m"),
        (None, None),
        (None, None),
    ]
    input_df = table(spark, documents)
    clean_df = drop_contaminated(
        input_df, table(spark, [(None, item), (None, item)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == input_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        documents[n] for n in (1, 3, 4, 5)
    )


def test_detects_short_items_and_unsegmented_scripts(spark):
    chinese = "下列哪一项最能说明光合作用在地球碳循环以及大气氧含量变化之中所起的作用"
    items = [
        (1, "Who wrote Pride and Prejudice?"),
        (2, f"{chinese}？"),
        (3, "Antidisestablishment"),
    ]
    documents = [
        (1, "Quiz: who wrote 'Pride and Prejudice'? Nobody knew."),
        (2, f"请回答{chinese.replace('地球', '全球')}并说明理由"),
        (3, "antidisestablishment"),
        (4, "Who wrote Pride and Sensibility? 光合作用在哪里"),
    ]
    flagged_df = flag_contaminated(
        table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
    )
    expected = [
        (1, True, 1, 1, 5),
        (2, True, 1, 2, 13),
        (3, True, 1, 3, 1),
        (4, False, 0, None, 0),
    ]
    assert to_multiset(flagged_df) == to_multiset(expected)


@pytest.mark.parametrize("max_groups", [0, 3, 1000])
def test_extending_frequent_seeds_preserves_results(spark, side_by_side, max_groups):
    rng = random.Random(2)
    prompts = [generate_text(size, size).split() for size in (8, 11, 16)]

    def generate_prompt_text(prompt_count):
        words = []
        for prompt in rng.choices(prompts, k=prompt_count):
            words += rng.choices("abcdef", k=rng.randint(0, 4))
            words += [word if rng.random() < 0.9 else "other" for word in prompt]
        return " ".join(words + rng.choices("abcdef", k=rng.randint(0, 6)))

    items = [(n, generate_prompt_text(1)) for n in range(60)]
    documents = [(n, generate_prompt_text(rng.randint(1, 2))) for n in range(150)]

    def check(max_groups):
        input_dfs = table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
        flagged_df = flag_contaminated(*input_dfs, max_groups=max_groups)
        assert to_multiset(flagged_df) == to_multiset(
            brute_force_contamination(documents, items)
        )

    side_by_side(check)


@pytest.mark.parametrize("prompt_words", [9, 12])
def test_joined_rows_grow_linearly_with_a_shared_prompt(
    spark, side_by_side, prompt_words
):
    def count_joined_rows(prompt_words, count):
        texts = [
            (n, f"{generate_text(0, prompt_words)} u{n} v{n} w{n} x{n}")
            for n in range(2 * count)
        ]
        index = BenchmarkIndex(table(spark, texts[:count], BENCHMARK_SCHEMA))
        return index.hits(table(spark, texts[count:])).count()

    def check(prompt_words):
        assert count_joined_rows(prompt_words, 200) <= 4 * count_joined_rows(
            prompt_words, 50
        )

    side_by_side(check)


def test_repetitive_text_does_not_cause_join_explosion(spark):
    documents = [(1, "la " * 300_000), (2, "la " * 9)]
    items = [(5, "la " * 3000)]
    flagged_df = flag_contaminated(
        table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(1, True, 1, 5, 13), (2, False, 0, None, 0)]
    )


def test_duplicate_items_are_counted_without_join_explosion(spark):
    leak = generate_text(1, 30)
    other = generate_text(2, 30)
    items = [
        *((n, leak) for n in range(5, 20_005)),
        (5, leak),
        (6, other),
        (None, other),
    ]
    documents = [
        *((n, leak) for n in range(2000)),
        (-1, other),
        (-2, f"{other} {leak}"),
    ]
    flagged_df = flag_contaminated(
        table(spark, documents), table(spark, items, BENCHMARK_SCHEMA)
    )
    expected = [(-1, True, 2, None, 13), (-2, True, 20_001, None, 13)]
    assert to_multiset(flagged_df) == to_multiset(
        [*expected, *((n, True, 20_000, 5, 13) for n in range(2000))]
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("111111",))
    SpacedSeeds(substitutions=1, masks=("111111",))


def test_empty_tables(spark):
    documents = [(1, generate_text(1, 30))]
    items = [(1, generate_text(1, 30))]
    assert not flag_contaminated(
        table(spark, []), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    flagged_df = flag_contaminated(
        table(spark, documents), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert to_multiset(flagged_df) == to_multiset([(1, False, 0, None, 0)])


def test_query_detects_contamination_in_sample(spark, corpus, corpus_texts):
    items = pq.read_table(f"{corpus}/benchmark.parquet")["text"].to_pylist()
    items = [" ".join(tokenize_words(item)) for item in items]
    texts = {doc_id: " ".join(tokenize_words(text)) for doc_id, text in corpus_texts}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = benchmark_contamination(spark, corpus).collect()
    flagged = {row.doc_id: items[row.item_id] for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts)
        and exact_match_ids
        and exact_match_ids <= flagged.keys()
    )
    assert all(
        max_window_matches(texts[n].split(), item.split()) >= 10
        for n, item in flagged.items()
    )
