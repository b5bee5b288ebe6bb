import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import to_multiset, edge_case_documents, generate_text, table
from tillbook.llm.license_notices import NAMES, PHRASES, TEMPLATES
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.queries import license_labels

WRAPPED_NOTICE = """/*
 * Copyright (c) Nobody.
 *
 * Permission is hereby granted, free of charge, to anyone obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 */"""
GNU_NOTICE = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU {} Public
# {} as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_phrase_positions(text):
    words = words_of(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def brute_force_labels(text):
    """Label text by matching every license name at each word and every template on each line."""
    words = words_of(text)
    labels = {label for _, label in find_phrase_positions(text)}
    names = [(words_of(name), label) for name, label in NAMES.items()]
    for start in range(len(words)):
        matches = [
            (len(tokens), label)
            for tokens, label in names
            if words[start : start + len(tokens)] == tokens
        ]
        labels.update(label for _, label in sorted(matches)[-1:])
    templates = [(label, set(words_of(template))) for label, template in TEMPLATES]
    for line in map(set, map(words_of, text.split("\n"))):
        labels.update(
            label
            for label, tokens in templates
            if 10 * len(tokens & line) >= 9 * len(tokens)
        )
    return ",".join(sorted(labels))


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_similarity_join_matches_brute_force(spark, side_by_side, threshold):
    def check(threshold):
        rng = random.Random(6)
        vocabulary = [f"w{n}" for n in range(40)]
        weights = [1 / (n + 2) for n in range(40)]

        def sample_words(max_words):
            return rng.choices(vocabulary, weights, k=rng.randint(2, max_words))

        templates = [(f"t{n}", sample_words(14)) for n in range(15)]
        documents = [
            [sample_words(40) for _ in range(rng.randint(1, 4))] for _ in range(80)
        ]
        expected = [
            (doc_id, sum(map(len, blocks[:n])), label, float(containment))
            for doc_id, blocks in enumerate(documents)
            for n, block in enumerate(blocks)
            for label, words in templates
            if (containment := Fraction(len({*words} & {*block}), len({*words})))
            >= Fraction(str(threshold))
        ]
        texts = [".\n".join(map(" ".join, blocks)) for blocks in documents]
        template_texts = [(label, " ".join(words)) for label, words in templates]
        rows = scan_licenses(
            table(spark, enumerate(texts)), template_texts, {}, threshold
        ).collect()
        assert to_multiset(
            (row.doc_id, *match) for row in rows for match in row.matches
        ) == to_multiset(expected)
        assert expected

    side_by_side(check)


def test_labels_notices_phrases_and_edge_case_rows(spark):
    expected_labels = {
        WRAPPED_NOTICE: ("mit",),
        "Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by-nc"),
        "the GNU General\n\nPublic_License, cc by cc by": ("cc-by", "gpl"),
        "Submit license plates. The éMIT license, and the MIT licenses.": (),
        "All the tables were reserved for the civil rights dinner.": (),
        GNU_NOTICE.format("Lesser General", "License"): ("lgpl",),
        GNU_NOTICE.format("Affero General", "Licence"): ("agpl",),
        GNU_NOTICE.format("General", "Licence"): ("gpl",),
        "A Creative Commons Attribution-NonCommercial-ShareAlike work.": (
            "cc-by-nc-sa",
        ),
        "All is well.\nRights are reserved.": (),
        f"{generate_text(1, 30_000)}\nAll rights reserved.": ("all-rights-reserved",),
    }
    documents = [
        *enumerate(expected_labels),
        (0, WRAPPED_NOTICE),
        (0, ""),
        (None, WRAPPED_NOTICE),
    ]
    documents += edge_case_documents()
    rows = scan_licenses(table(spark, documents)).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, *map(tuple, r.places), *r.labels) for r in rows
    ) == to_multiset(
        (
            doc_id,
            len(words_of(text)),
            *find_phrase_positions(text),
            *expected_labels.get(text, ()),
        )
        for doc_id, text in documents
    )
    assert {row.score for row in rows if row.labels == ["mit"]} == {43 / 45}
    assert {row.score for row in rows if row.places} == {1}
    assert {row.score for row in rows if not row.labels} == {0}


def test_handles_empty_input_and_empty_template_list(spark):
    assert not scan_licenses(table(spark, [])).collect()
    (row,) = scan_licenses(table(spark, [(1, "MIT License")]), templates=[]).collect()
    assert (row.labels, row.matches) == (["mit"], [])


def test_query_matches_brute_force_on_sample(spark, corpus, corpus_texts):
    rows_by_id = {row.doc_id: row for row in license_labels(spark, corpus).collect()}
    assert len(rows_by_id) == len(corpus_texts)
    for doc_id, text in corpus_texts:
        labels_by_position, row = dict(find_phrase_positions(text)), rows_by_id[doc_id]
        bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        labels = ",".join(sorted(set(labels_by_position.values())))
        assert row[1:6] == (
            len(words_of(text)),
            len(labels_by_position),
            *bounds,
            labels,
        )
        assert row.labels == brute_force_labels(text) and row.score == bool(row.labels)
