"""Tests that the batch splitting and encoding helpers are lossless."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm import batches
from tests.llm.corpus import odd_rows, split_words


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    encoded = batches.encode_varints(
        np.array(values, np.int64), np.array([0, len(values) // 2, len(values)])
    )
    assert batches.decode_varints(b"".join(encoded.to_pylist())).tolist() == values


def test_rebatching_preserves_row_order_and_fills_batches(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 100)
    texts = ["x" * 34, None, "y" * 34, "z" * 500, "", "w" * 34, "v" * 34, "u"]
    chunks = [texts[:1], [], texts[1:5], texts[5:]]
    input_batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())}) for chunk in chunks
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in batches.rebatch_by_text_size(input_batches)
    ]
    assert rebatched == [texts[:3], texts[3:4], texts[4:7], texts[7:]]


def test_splits_words_on_ascii_whitespace_only():
    texts = [text for _, text, _ in odd_rows()]
    words, counts = batches.split_words(pa.array(texts))
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.to_pylist() == [word for text in texts for word in split_words(text)]


def test_limit_arrow_batches_caps_batch_size(spark):
    session = spark.newSession()
    batches.limit_arrow_batches(session)
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    sizes_df = texts_df.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter
        ),
        "size bigint",
    )
    assert max(row.size for row in sizes_df.collect()) < 1.1 * batches.BATCH_BYTES
