import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, edge_case_documents, generate_text, table
from tillbook.llm.quality import (
    BOILERPLATE_PHRASES,
    QualityRules,
    assess_quality,
    clean_documents,
    get_line_drop_reason,
)
from tillbook.llm.queries import quality_verdicts

BASE_METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LINE_RULE_CASES = {
    "Home | News | Contact": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "Either a | b holds, or else c | d does, as the long proof below will show in full.": None,
    "© 2020 Acme. ALL RIGHTS RESERVED.": "boilerplate",
    f"{generate_text(1, 40)} They never read the privacy policy.": None,
    "A sign in town.": None,
    "Read more": "punctuation",
    "version 1.2": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
    "Really?!": None,
    "She said “stop.”": None,
    "One sentence. And an address at the end, a@example.org": None,
    "这是一个句子。": None,
    "": None,
    " \t": None,
}


def expected_base_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_line_rules_return_expected_drop_reasons(spark):
    lines_df = table(spark, enumerate(LINE_RULE_CASES))
    assert (
        dict(lines_df.select("text", get_line_drop_reason(F.col("text"))).collect())
        == LINE_RULE_CASES
    )


def test_metrics_for_edge_cases_and_threshold_boundaries(spark):
    repeated_text = generate_text(2, 15)
    documents = edge_case_documents() + [
        (1, generate_text(1, 49)),
        (2, generate_text(1, 50)),
        (3, f"{repeated_text} {generate_text(3, 30)} {repeated_text}"),
        (4, f"{repeated_text} {generate_text(3, 29)} {repeated_text}"),
        (5, "a\u00a0b \U0001f600\x0bc\r\n\n \n\na a a a\na a a a\n<#>"),
    ]
    rows = assess_quality(table(spark, documents)).collect()
    expected = to_multiset(expected_base_metrics(*row) for row in documents)
    assert (
        to_multiset([row[name] for name in BASE_METRIC_COLUMNS] for row in rows)
        == expected
    )
    assert all(row.kept != row.base_failed for row in rows)
    assert {row.doc_id for row in rows if row.kept} == {2, 3, 8998, 8999, 9005, None}


def test_drops_failing_lines_and_documents_over_loss_threshold(spark):
    article = generate_text(4, 100)[:599] + "."
    documents = [
        (1, f"Home | News | Contact\n{article}\n\nAll rights reserved."),
        (2, f"{'x' * 199}\n{article}"),
        (3, f"{'x' * 200}\n{article}"),
        (None, article),
        (None, article),
        (5, None),
    ]
    df = table(spark, documents)
    cleaned_df = clean_documents(df)
    assert cleaned_df.columns == df.columns
    assert to_multiset(cleaned_df.select("doc_id", "text", "kept")) == to_multiset(
        [(1, f"{article}\n", "kept"), *((n, article, "kept") for n in (2, None, None))]
    )
    assert (
        clean_documents(df, QualityRules(max_lost_percent=0, boilerplate=())).count()
        == 2
    )


def naive_clean_lines(text):
    """Remove lines that fail a quality rule, using plain string methods instead of Spark."""

    def should_drop(line):
        n_separators, n_symbols = (
            sum(map(line.count, chars)) for chars in ("|>»›·•", "#*$%&|<>!?~^=")
        )
        normalized = "".join(
            char if char.isalnum() else " " for char in f" {line.lower()} "
        )
        last_chars = (word.rstrip("\"'”’»)]")[-1:] for word in line.split())
        has_terminator = {*".!?…"}.intersection(last_chars) or {
            *"。！？؟।"
        }.intersection(line)
        return (
            n_separators >= max(2, len(line) / 30)
            or (
                len(line) <= 160
                and any(f" {phrase} " in normalized for phrase in BOILERPLATE_PHRASES)
            )
            or n_symbols > max(3, len(line) / 10)
            or (line.strip() and not has_terminator)
        )

    return "\n".join(line for line in text.split("\n") if not should_drop(line))


def test_quality_verdicts_query_matches_naive_implementation(
    spark, corpus, corpus_texts
):
    expected = []
    for doc_id, text in corpus_texts:
        lost_chars = len(text) - len(naive_clean_lines(text))
        *_, base_failed = expected_base_metrics(doc_id, text)
        expected.append(
            (doc_id, lost_chars, not base_failed and 4 * lost_chars <= len(text))
        )
    result_df = quality_verdicts(spark, corpus).select("doc_id", "lost_chars", "kept")
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert not assess_quality(table(spark, [])).collect()


def test_quality_verdicts_query_agrees_with_sample_labels(spark, corpus, corpus_texts):
    result_df = quality_verdicts(spark, corpus)
    assert to_multiset(result_df.select(BASE_METRIC_COLUMNS)) == to_multiset(
        expected_base_metrics(*row) for row in corpus_texts
    )
    labelled_df = result_df.join(
        spark.read.parquet(f"{corpus}/labels.parquet"), "doc_id"
    )
    pass_rate = F.avg(F.col("kept").cast("int"))
    pass_rate_by_label = dict(
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(pass_rate)
        .collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.2
