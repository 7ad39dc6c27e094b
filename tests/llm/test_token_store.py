"""Tests for grammar compression and the token store."""

import os
import zlib
from itertools import accumulate

import hypothesis
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import jobs
from tallyworks.llm.grammar import Grammar
from tallyworks.llm.token_store import read_token_store, write_token_store
from tallyworks.llm.tokens import Vocabulary
from tallyworks.session import settings
from tests.llm.corpus import documents, make_documents_df, odd_rows
from tests.support import assert_rows_equal

PHRASES = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 70_000]), min_size=1), st.integers(1, 40)
    ),
    min_size=1,
)


@hypothesis.settings(deadline=None)
@given(PHRASES, st.data())
def test_serialized_grammar_round_trips_any_slice(phrases, data):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = Grammar.from_columns(Grammar.of(np.array(ids, np.uint32)).to_columns())
    start, stop = sorted(
        data.draw(st.tuples(st.integers(0, len(ids)), st.integers(0, len(ids))))
    )
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("n_ids", [60_000, 100_000])
def test_grammar_round_trips_when_symbol_count_exceeds_uint16(n_ids):
    ids = np.tile(np.random.default_rng(0).permutation(n_ids).astype(np.uint32), 8)
    grammar = Grammar.from_columns(Grammar.of(ids).to_columns())
    assert len(grammar.expansions) > 1 << 16 and len(grammar.sequence) < len(ids) / 2
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


def test_nested_rules_compress_repeats_to_logarithmic_size():
    grammar = Grammar.of(np.array([5, 6, 7] * 4096 + [9] * 4096, np.uint32))
    assert len(grammar.sequence) + len(grammar.rules) < 120
    rule_lengths = grammar.expansions[len(grammar.terminals) :]
    assert (
        rule_lengths.tolist()
        == grammar.expansions[grammar.rules].reshape(-1, 2).sum(axis=1).tolist()
    )


def test_stores_token_ids_in_doc_id_order(spark, corpus, token_ids):
    stored_rows = (
        jobs.grammar_token_store(spark, corpus.folder).orderBy("start").collect()
    )
    encoded = [
        (doc_id, np.array(token_ids(text), "<u4")) for doc_id, text, _ in corpus.rows
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in stored_rows], expected
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in expected), key=lambda doc_id: (doc_id is None, doc_id)
    )


def test_start_offsets_are_correct_when_range_partitions_share_a_file(
    spark, tmp_path, token_ids
):
    texts = [f"word {i}" for i in range(600)]
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "300",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        write_token_store(
            make_documents_df(spark, *texts), jobs.load_word_vocabulary(), str(tmp_path)
        )
    expected_offsets = [0, *accumulate(len(token_ids(text)) for text in texts)][:-1]
    assert_rows_equal(
        read_token_store(spark, str(tmp_path)).select("doc_id", "start"),
        enumerate(expected_offsets),
    )


def test_selected_documents_round_trip_with_byte_level_tokenizer(
    spark, tmp_path, tight_limits
):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    docs = documents(spark, odd_rows())
    store_dir = str(tmp_path / "store [1]")
    write_token_store(docs, vocabulary, store_dir)
    expected = {
        doc_id: f"{text or ''}<|endoftext|>" for doc_id, text, _ in odd_rows()[::5]
    }
    tokenizer = Tokenizer.from_file(vocabulary.path)
    decoded = {
        row.doc_id: tokenizer.decode(
            np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False
        )
        for row in read_token_store(spark, store_dir, [*expected, 2]).collect()
    }
    assert decoded == expected
    assert read_token_store(spark, store_dir, []).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(docs, vocabulary, store_dir)
