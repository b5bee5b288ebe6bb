"""Tests for chat formatting and parsing. All conversation turns here are synthetic."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, generate_text, table
from tillbook.llm.chat import (
    CONTROL_TOKENS,
    ROLE_MARKERS,
    escape_control_tokens,
    format_conversations,
    parse_conversations,
    unescape_control_tokens,
)
from tillbook.llm.queries import chat_digests
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TURNS = [
    (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 1, "user", "<\\/s> \\ [ROLE]x[TEXT] <|endoftext|> <"),
    (1, 0, "system", " leading and trailing \n"),
    (2, 0, "assistant", None),
    (2, None, None, "no turn, no role"),
    (2, 1, "tool[TEXT]", "日本語 \U0001f600 \x00"),
    (2, 3, "user", "tie"),
    (2, 3, "assistant", "ends in <"),
    (2, 4, "assistant", "\\/s> begins"),
    (2, 4, "assistant", "\\/s> begins"),
    (None, 0, "user", ""),
    (None, 1, "assistant", generate_text(1, 30_000)),
    *((3, n, ("user", "assistant")[n % 2], generate_text(n, 5)) for n in range(200)),
]


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (-1 if n is None else n, r or "", t or "")
            for c, n, r, t in rows
            if c == conv_id
        ]
        turns = [(role, text) for _, role, text in sorted(conv_rows)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(
            escape_control_tokens(text).join(
                ROLE_MARKERS.get(
                    role, (f"[ROLE]{escape_control_tokens(role)}[TEXT]", "[/TEXT]")
                )
            )
            for role, text in turns
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1], len(formatted)


@given(
    st.lists(st.sampled_from([*CONTROL_TOKENS, *"<[\\/s>]x", "INST]", "/s>"])).map(
        "".join
    )
)
def test_escaping_removes_control_tokens_and_is_reversible(text):
    assert not any(token in escape_control_tokens(text) for token in CONTROL_TOKENS)
    assert unescape_control_tokens(escape_control_tokens(text)) == text


def test_ordinary_text_is_not_escaped():
    assert (
        escape_control_tokens(r"a < b, c[i], \n, <span>") == r"a < b, c[i], \n, <span>"
    )


def test_single_conversation_input_ids_and_loss_mask(spark, library_tokenizer):
    turns = [(7, 1, "assistant", "Yes </s> no"), (7, 0, "user", "Ready?")]
    formatted_df = format_conversations(table(spark, turns, TURNS_SCHEMA))
    (row,) = formatted_df.collect()
    user_ids, assistant_ids = (
        library_tokenizer.encode(text).ids for text in ("Ready?", r"Yes <\/s> no")
    )
    assert row.input_ids == [50259, *user_ids, 50260, 50261, *assistant_ids, 50262]
    assert row.loss_mask == [False] * (len(user_ids) + 3) + [True] * (
        len(assistant_ids) + 1
    )

    (parsed,) = parse_conversations(formatted_df).collect()
    assert parsed.formatted == r"[INST]Ready?[/INST]<s>Yes <\/s> no</s>"
    assert parsed.turns == [("user", "Ready?"), ("assistant", "Yes </s> no")]
    assert parsed.loss_text == "Yes </s> no"


@pytest.mark.parametrize(("part_chars", "max_group_rows"), [(1 << 20, 1000), (100, 10)])
def test_edge_case_turns_round_trip(spark, configure, part_chars, max_group_rows):
    configure(MAX_GROUP_ROWS_SETTING, max_group_rows)
    digests_df = chat_digests(table(spark, EDGE_CASE_TURNS, TURNS_SCHEMA), part_chars)
    assert to_multiset(digests_df) == to_multiset(expected_digests(EDGE_CASE_TURNS))


def test_long_conversation_is_split_into_parts(spark):
    parts_df = format_conversations(
        table(spark, EDGE_CASE_TURNS, TURNS_SCHEMA), part_chars=1000
    )
    sizes = [len(row.input_ids) for row in parts_df.filter("conv_id = 3").collect()]
    assert len(sizes) > 5 and max(sizes) < 1100


def test_empty_input_returns_no_rows(spark):
    assert not chat_digests(table(spark, [], TURNS_SCHEMA)).collect()


def test_sample_conversations_round_trip(spark, corpus):
    path = f"{corpus}/conversations.parquet"
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    assert to_multiset(chat_digests(spark.read.parquet(path))) == to_multiset(
        expected_digests(rows)
    )
