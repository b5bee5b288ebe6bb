import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillbook.llm.tokenizer import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> list[tuple[int, str]]:
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return tokenizer
