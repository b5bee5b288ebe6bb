"""Converts conversations to token ids and loss masks for supervised fine-tuning.

The formatted text is never tokenised as a whole. Each text is encoded separately and the chat
template's reserved ids are inserted in between, so no token crosses a turn boundary and no content
can produce a reserved id. The template is::

    [SYS]system text[/SYS][INST]user text[/INST]<s>assistant text</s>[ROLE]name[TEXT]text[/TEXT]

The last form is used for all other roles. A control token inside a text is escaped by inserting a
backslash after its first character, or one more if it is already escaped. This keeps the formatted
text unambiguous too, and makes escaping reversible.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import chunks, to_list_array, sizes_to_offsets, concat_ranges
from tillbook.llm.tokenizer import PieceEncoder, SharedTokenizer
from tillbook.operators.ordering import OrderedGroups

TRAINED_ROLE = "assistant"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_TEXT_END = "[/TEXT]"
# Control token ids are assigned in this order, starting after the tokenizer's vocabulary.
CONTROL_TOKENS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _TEXT_END,
)
PART_CHARS = 1 << 20

_CONTROL_SUFFIX_PATTERN = "|".join(
    rf"(?<={re.escape(token[0])})\\*{re.escape(token[1:])}" for token in CONTROL_TOKENS
)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?={_CONTROL_SUFFIX_PATTERN})")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])(?={_CONTROL_SUFFIX_PATTERN})\\")
_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_TURNS_PER_BATCH = 1 << 12


def escape_control_tokens(text: str) -> str:
    """Escape all ``CONTROL_TOKENS`` in the text."""
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape_control_tokens(text: str) -> str:
    """Reverse ``escape_control_tokens``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str | None = None,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one sequence per conversation.

    Returns ``conv_id``, ``part``, ``input_ids`` and a ``loss_mask`` that is true for each assistant
    text and its closing token. Conversations longer than ``part_chars`` characters are split into
    multiple rows ordered by ``part``. A single turn is never split, regardless of its length.

    Null roles and texts are treated as empty. Null turns sort first, ties are broken by role and
    text, and duplicate rows become repeated turns. Rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows, and extra columns are ignored.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    turns = conversations.select(F.col("conv_id").cast("bigint"), "turn", role, text)
    turn_size = F.length("role").cast("bigint") + F.length("text") + 1
    ordered_turns = OrderedGroups.of(turns, ["conv_id"], ["turn", "role", "text"])
    parts = (
        ordered_turns.running_sum("end", turn_size)
        .rows()
        .groupBy(
            "conv_id", F.floor((F.col("end") - turn_size) / part_chars).alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("end", "role", "text"))).alias("turns")
        )
    )
    return parts.mapInArrow(
        partial(
            _encode_batches, SharedTokenizer(conversations.sparkSession, tokenizer_path)
        ),
        "conv_id bigint, part bigint, input_ids array<int>, loss_mask array<boolean>",
    )


def parse_conversations(
    formatted: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode the output of ``format_conversations`` using only its token ids and loss masks.

    Returns ``conv_id``, ``part``, the original ``turns`` (``role``, ``text``), the unescaped
    ``loss_text`` selected by the mask, and the ``formatted`` text including control tokens.
    """
    return formatted.select("conv_id", "part", "input_ids", "loss_mask").mapInArrow(
        partial(
            _parse_batches, SharedTokenizer(formatted.sparkSession, tokenizer_path)
        ),
        "conv_id bigint, part bigint, turns array<struct<role: string, text: string>>, "
        "loss_text string, formatted string",
    )


def _turn_to_segments(role: str, text: str) -> list[tuple[str, str, bool]]:
    """Split a turn into segments of (text, trailing control token, loss flag for both)."""
    if role not in ROLE_MARKERS:
        return [
            ("", _ROLE, False),
            (escape_control_tokens(role), _TEXT, False),
            (escape_control_tokens(text), _TEXT_END, False),
        ]
    start_token, end_token = ROLE_MARKERS[role]
    return [
        ("", start_token, False),
        (escape_control_tokens(text), end_token, role == TRAINED_ROLE),
    ]


def _encode_batches(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    control_ids = {
        token: tokenizer.vocabulary_size + i for i, token in enumerate(CONTROL_TOKENS)
    }
    for batch in chunks(batches, "turns", _TURNS_PER_BATCH):
        segments_by_part = [
            [
                segment
                for turn in turns
                for segment in _turn_to_segments(turn["role"], turn["text"])
            ]
            for turns in batch["turns"].to_pylist()
        ]
        texts, control_tokens, loss_flags = zip(
            *(segment for part in segments_by_part for segment in part)
        )
        text_ids, text_offsets = tokenizer.encoder().encode(
            pa.array(texts, pa.binary())
        )

        # Compute segment offsets as the prefix sums of the segment sizes.
        text_sizes = np.diff(text_offsets)
        segment_offsets = sizes_to_offsets(text_sizes + 1)
        ids = np.empty(segment_offsets[-1], np.int32)
        ids[concat_ranges(segment_offsets[:-1], text_sizes)] = text_ids
        ids[segment_offsets[1:] - 1] = [control_ids[token] for token in control_tokens]

        # Build the loss mask as the prefix sum of the flag deltas at each segment start.
        mask_deltas = np.zeros(segment_offsets[-1], np.int8)
        mask_deltas[segment_offsets[:-1]] = np.diff(
            np.array(loss_flags, np.int8), prepend=0
        )
        mask = np.cumsum(mask_deltas, dtype=np.int8) > 0

        part_offsets = segment_offsets[
            sizes_to_offsets(np.array([len(part) for part in segments_by_part]))
        ]
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "input_ids": to_list_array(ids, part_offsets),
                "loss_mask": to_list_array(mask, part_offsets),
            }
        )


def _parse_batches(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "input_ids"):
        parse = partial(_parse_part, tokenizer.encoder(), tokenizer.vocabulary_size)
        turns, loss_texts, formatted_texts = zip(
            *map(parse, batch["input_ids"], batch["loss_mask"])
        )
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                "turns": pa.array(turns, _TURNS_TYPE),
                "loss_text": loss_texts,
                "formatted": formatted_texts,
            }
        )


def _parse_part(
    encoder: PieceEncoder,
    first_reserved: int,
    input_ids: pa.ListScalar,
    loss_mask: pa.ListScalar,
) -> tuple[list[tuple[str, str]], str, str]:
    ids = np.asarray(input_ids.values)
    mask = np.asarray(loss_mask.values)
    role_by_end_token = {
        end_token: role for role, (_, end_token) in ROLE_MARKERS.items()
    }
    turns = []
    loss_segments = []
    formatted_segments = []
    start = 0
    for end in np.flatnonzero(ids >= first_reserved).tolist():
        text = encoder.decode(ids[start:end])
        control_token = CONTROL_TOKENS[ids[end] - first_reserved]
        formatted_segments += text, control_token
        loss_segments.append(
            unescape_control_tokens(encoder.decode(ids[start:end][mask[start:end]]))
        )
        if control_token == _TEXT:
            role_by_end_token[_TEXT_END] = unescape_control_tokens(text)
        elif control_token in role_by_end_token:
            turns.append(
                (role_by_end_token[control_token], unescape_control_tokens(text))
            )
        start = end + 1
    return turns, "".join(loss_segments), "".join(formatted_segments)
