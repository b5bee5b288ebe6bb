"""Line-first cleaning: judge every line, remove those that fail, then judge what was lost.

A page with a menu above a good article keeps the article. A page that is mostly menu is rejected,
as are texts that are very short or repeat themselves. Nothing is shuffled.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_text_column

LINE_DROP_REASONS = ("navigation", "boilerplate", "punctuation")
# Stock phrases of page furniture and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "log in to",
    "lorem ipsum",
    "privacy policy",
    "share this",
    "sign in to",
    "sign up for",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_MENU_SEPARATOR = "[|>»›·•]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？؟।]"""
_NOISY_PUNCTUATION = "[#*$%&|<>!?~^=]"
_MIN_NOISY_PUNCTUATION = 4
_SYMBOLS = b"#*$%&|<>"
# White space, and the bytes that continue a UTF-8 character.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for documents.

    A line is ``navigation`` if it has two menu separators or more, and one for every
    ``menu_item_chars`` characters. It is ``boilerplate`` if it has at most ``notice_chars``
    characters and one of the phrases. It fails on ``punctuation`` if no sentence ends in it, or if
    it has four or more symbols, question and exclamation marks that exceed ``max_mark_percent`` of
    it. The first fault counts, and a blank line has none.
    """

    menu_item_chars: int = 30
    notice_chars: int = 160
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_mark_percent: int = 10
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 25


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Measure, clean and judge each document (``doc_id``, ``text``).

    Of the text as given, with words split at ASCII white space, the result has ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in a three-word window that occurs twice) and ``base_failed`` (too
    short or too repetitive). Of the cleaning it has ``n_<fault>_lines`` for each of the
    ``LINE_FAULTS``, ``lost_chars`` and ``clean_text``. A document is ``kept`` unless it is
    ``base_failed`` or has lost more than ``max_lost_percent`` of its characters.

    A null text is empty, and so is not kept. A value exactly on a limit passes. Texts of any
    length are read whole. Every row is judged on its own, also if it is repeated or its id is
    null. No documents give no rows, and other columns are ignored.
    """
    counts = [
        F.size(_filter_by_drop_reason(F.col("lines"), fault))
        .cast("bigint")
        .alias(f"n_{fault}_lines")
        for fault in LINE_DROP_REASONS
    ]
    return _apply_quality_rules(documents.select("doc_id", "text"), rules).select(
        "row.doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        *counts,
        "lost_chars",
        "clean_text",
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with the cleaned ``text`` and all other columns."""
    cleaned = F.col("row").withField("text", F.col("clean_text"))
    return (
        _apply_quality_rules(documents, rules)
        .filter("kept")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def get_line_drop_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """The first of the ``LINE_FAULTS`` that a line has, or null."""
    length = F.length(line)
    separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR))
    is_menu = separators >= F.greatest(F.lit(2), length / rules.menu_item_chars)

    phrases = "|".join(rf"\Q{phrase}\E" for phrase in rules.boilerplate) or "(?!)"
    is_notice = (length <= rules.notice_chars) & line.rlike(rf"(?iu)\b(?:{phrases})\b")

    allowed_marks = length.cast("bigint") * rules.max_mark_percent / 100
    marks = F.regexp_count(line, F.lit(_NOISY_PUNCTUATION))
    is_loud = marks > F.greatest(F.lit(_MIN_NOISY_PUNCTUATION - 1), allowed_marks)
    is_fragment = ~line.rlike(_SENTENCE_END) & line.rlike(r"\S")
    return (
        F.when(is_menu, "navigation")
        .when(is_notice, "boilerplate")
        .when(is_loud | is_fragment, "punctuation")
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("line"), get_line_drop_reason(line, rules).alias("fault")
        ),
    )
    measures = map_text_column(
        _compute_text_metrics,
        "text",
        ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS),
    )
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    length = F.length(text).cast("bigint")
    lost_too_much = 100 * F.col("lost_chars") > rules.max_lost_percent * length
    return (
        documents.select(F.struct("*").alias("row"), measures)
        # As the output of a generator, the lines are judged once however often they are used.
        .withColumn("lines", F.explode(F.array(lines)))
        .withColumn(
            "clean_text",
            F.array_join(_filter_by_drop_reason(F.col("lines"), None)["line"], "\n"),
        )
        .withColumn("lost_chars", length - F.length("clean_text"))
        .withColumn("base_failed", too_short | repetitive)
        .withColumn("kept", ~F.col("base_failed") & ~lost_too_much)
    )


def _filter_by_drop_reason(lines: Column, fault: str | None) -> Column:
    return F.filter(lines, lambda line: line["fault"].eqNullSafe(fault))


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    shifted = (islice(words, start, None) for start in range(_REPEAT_WINDOW))
    windows = list(map(b" ".join, zip(*shifted)))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.fromiter(map(counts.get, windows), np.int64, len(windows)) > 1
    return int(np.count_nonzero(np.convolve(repeated, np.ones(_REPEAT_WINDOW, bool))))
