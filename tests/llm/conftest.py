"""Fixtures for test corpora and the reference tokenizer used to verify token ids."""

from collections.abc import Callable
from typing import NamedTuple

import pytest
from tokenizers import Tokenizer

from tallyworks.llm import (
    batches,
    count_exchange,
    hamming,
    jobs,
    line_dedup,
    measures,
    mixing,
    tokens,
)
from tests.llm.corpus import Row, odd_rows, unruly_rows, write_documents
from tests.support import small_limits


class Corpus(NamedTuple):
    """A data folder and the rows of its ``documents`` table."""

    folder: str
    rows: list[Row]


@pytest.fixture
def tight_limits(spark, monkeypatch):
    """Lower the batch, shard and broadcast limits so that small inputs exercise the large-corpus code paths."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 3000)
    monkeypatch.setattr(tokens, "CACHE_WORDS", 256)
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    monkeypatch.setattr(hamming, "TRIE_LEAVES", 8)
    monkeypatch.setattr(count_exchange, "FAN_BITS", 3)
    monkeypatch.setattr(measures, "LONG_TEXT_BYTES", 30)
    monkeypatch.setattr(measures, "PIECE_UNITS", 5)
    monkeypatch.setattr(line_dedup, "RESIDENT_KEYS", 2)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    monkeypatch.setattr(mixing, "LEVELS_PER_STAGE", 2)
    monkeypatch.setattr(mixing, "BUNDLE_SOURCES", 2)
    with small_limits(spark):
        yield


@pytest.fixture(params=["odd", "unruly_and_large", "empty"])
def corpus(request, tmp_path) -> Corpus:
    """Parametrized corpus: edge-case rows, the same plus duplicates and null ids under `tight_limits`, or empty."""
    if request.param == "unruly_and_large":
        request.getfixturevalue("tight_limits")
    rows = {"odd": odd_rows, "unruly_and_large": unruly_rows, "empty": list}[
        request.param
    ]()
    return Corpus(write_documents(tmp_path, rows), rows)


@pytest.fixture(scope="session")
def token_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes text directly with the tokenizer and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(jobs.load_word_vocabulary().path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
