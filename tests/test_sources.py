"""Tests for folder readers, the table store and scratch space."""

from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyworks.session import settings
from tallyworks.sources import corpus_folder, scratch
from tallyworks.sources import store as store_module
from tallyworks.sources.corpus_folder import read_corpus
from tallyworks.sources.keyed_text import read_counts, write_counts
from tallyworks.sources.listing import list_folder
from tallyworks.sources.store import APPEND, REPLACE, Store, TableSpec
from tallyworks.sources.sweep_folders import read_sweep_folders
from tallyworks.sources.tables import write_table
from tests.support import assert_rows_equal, write_files

TABLES = {
    "parents": TableSpec("id int, value string", ["id"]),
    "children": TableSpec("id int, value string", ["id"], owner="parents"),
    "log": TableSpec("id int, value string", APPEND),
    "latest": TableSpec("id int, value string", REPLACE),
}


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, value string").coalesce(1)


def test_corpus_folder_is_read_verbatim(spark, tmp_path):
    documents = {
        "doc1": "a\r\n",
        "empty": "",
        "a b+c%20 [1],=@": "\ufeffx",
        "Doc1": "\x00",
        "x.gz": "y",
        "e m+%": "",
    }
    ignored_files = {"_SUCCESS": "", ".hidden": "z", "_a=b": "z", "below/inner": "z"}
    input_dir = write_files(tmp_path / "in [1]", documents | ignored_files)
    assert_rows_equal(read_corpus(spark, input_dir), documents.items())


def test_list_folder_returns_all_entries_up_to_max_depth(spark, tmp_path):
    names = ["_SUCCESS", "a:b", 'line\nend\r "e\u0301" \\ %41+\u2028\U0001f600']
    input_dir = write_files(
        tmp_path,
        {**dict.fromkeys(names, ""), "below/full": "abc", "below/deep/unseen": ""},
    )
    entries_df = list_folder(spark, input_dir, 2).select(
        "depth", "name", when(~col("is_folder"), col("size"))
    )
    assert_rows_equal(
        entries_df,
        [
            *((1, name, 0) for name in names),
            (1, "below", None),
            (2, "full", 3),
            (2, "deep", None),
        ],
    )


def test_corpus_is_listed_once_without_per_file_py4j_calls(
    spark, tmp_path, monkeypatch
):
    names = [f"{prefix}{i}" for prefix in ("empty", "_hidden") for i in range(2000)]
    input_dir = write_files(tmp_path, dict.fromkeys(names, ""))
    list_folder_spy = Mock(wraps=list_folder)
    client = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(corpus_folder, "list_folder", list_folder_spy)
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        corpus = corpus_folder.open_corpus(spark, input_dir)
        documents_df = corpus.documents()
        skipped_df = corpus.skipped_files()
    method_calls = [
        call for call in send_command_spy.call_args_list if call.args[0].startswith("c")
    ]
    assert list_folder_spy.call_count == 1 and len(method_calls) < 1000
    assert (documents_df.count(), skipped_df.count(), corpus.count()) == (
        2000,
        2000,
        2000,
    )


def test_file_name_with_colon_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ValueError, match="a:b.*colon"):
        read_corpus(spark, write_files(tmp_path, {"a:b": "text"}))


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    # Deliberately invalid UTF-8.
    (tmp_path / "latin").write_bytes(b"caf\xe9")
    assert_rows_equal(read_corpus(spark, str(tmp_path)), [("latin", "caf\ufffd")])


def test_empty_folder_returns_empty_corpus(spark, tmp_path):
    assert_rows_equal(read_corpus(spark, str(tmp_path)), [])


def test_keyed_counts_round_trip(spark, tmp_path):
    rows = [
        ("d=1", word, 2, 10**12)
        for word in ["\ufeffa", "\ufeffb", "", "a@b", "a\tb", "1/2", " "]
    ]
    counts_df = spark.createDataFrame(
        rows, "file_name string, word string, word_count bigint, doc_size bigint"
    )
    write_counts(counts_df, str(tmp_path / "stage"), ["word_count", "doc_size"])
    assert_rows_equal(
        read_counts(spark, str(tmp_path / "stage"), ["word_count", "doc_size"]), rows
    )


def test_write_counts_rejects_names_containing_key_delimiter(spark, tmp_path):
    counts_df = spark.createDataFrame(
        [("a@b", "w", 1)], "file_name string, word string, word_count bigint"
    )
    with pytest.raises(Exception, match="document name holds @"):
        write_counts(counts_df, str(tmp_path / "stage"), ["word_count"])


def test_sweep_file_lines_are_numbered_across_splits(spark, tmp_path):
    long_log = [f"line {n}\r" for n in range(300)]
    input_dir = write_files(
        tmp_path,
        {
            "sweep_7/cycles_2 GHz.txt": "\n".join(long_log),
            "8/cycles_x.txt": "a\rb\n\n",
            "8/freq_x.txt": "1\n",
        },
    )
    expected = [
        (7, "2 GHz", line_no, line) for line_no, line in enumerate(long_log, start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_rows_equal(
            read_sweep_folders(spark, input_dir, "cycles_"),
            [*expected, (8, "x", 1, "a\rb"), (8, "x", 2, "")],
        )


def test_unnumbered_sweep_folders_get_distinct_negative_ids(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"monday/out/cycles_x.txt": "a", "tuesday/out/cycles_x.txt": "b"}
    )
    sweep_ids = {
        row.sweep_id
        for row in read_sweep_folders(spark, input_dir, "cycles_").collect()
    }
    assert len(sweep_ids) == 2 and max(sweep_ids) < 0


@pytest.mark.parametrize("loads_before_compaction", [1, 32])
def test_loads_upsert_rows_by_key(
    spark, tmp_path, monkeypatch, loads_before_compaction
):
    monkeypatch.setattr(
        store_module, "LOADS_BEFORE_COMPACTION", loads_before_compaction
    )
    monkeypatch.setattr(store_module, "GROWTH_BEFORE_COMPACTION", 0.1)
    store = Store(spark, str(tmp_path / "store [a]"), TABLES)
    assert_rows_equal(store.read("parents"), [])
    store.commit(dict.fromkeys(TABLES, pairs(spark, (1, "a"), (2, "b"))))
    snapshot_df = store.read("parents")
    store.commit(dict.fromkeys(["parents", "log", "latest"], pairs(spark, (2, "c"))))
    assert_rows_equal(snapshot_df, [(1, "a"), (2, "b")])
    assert_rows_equal(store.read("parents"), [(1, "a"), (2, "c")])
    assert_rows_equal(store.read("children"), [(1, "a")])
    assert_rows_equal(store.read("log"), [(1, "a"), (2, "b"), (2, "c")])
    assert_rows_equal(store.read("latest"), [(2, "c")])
    assert store.last_load() == 1
    assert len(store.superseded_folders()) == (
        2 + 1 + 1 if loads_before_compaction == 1 else 1
    )


def test_write_amplification_is_bounded_over_many_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "LOADS_BEFORE_COMPACTION", 4)
    store = Store(spark, str(tmp_path), TABLES)
    for load_id in range(100):
        df = spark.range(
            500 * load_id, 500 * (load_id + 1), numPartitions=1
        ).selectExpr("id", "md5(string(id)) AS value")
        store.commit({"parents": df, "log": df})
    upsert_sizes, append_sizes = (
        [part.stat().st_size for part in (tmp_path / n).rglob("part-*")]
        for n in ("parents", "log")
    )
    assert sum(append_sizes) < sum(upsert_sizes) < 4 * sum(append_sizes)
    assert len(append_sizes) == 100
    reopened_store = Store(spark, str(tmp_path), TABLES)
    assert (reopened_store.last_load(), reopened_store.read("parents").count()) == (
        99,
        50_000,
    )


def test_commit_is_atomic_across_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path), TABLES)
    store.commit({"parents": pairs(spark, (1, "a"))})
    failing_df = pairs(spark, (1, "b")).withColumn("value", raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        store.commit({"parents": pairs(spark, (1, "b")), "children": failing_df})
    assert_rows_equal(store.read("parents"), [(1, "a")])
    store.commit({"parents": pairs(spark, (1, "c"))})
    assert_rows_equal(store.read("parents"), [(1, "c")])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch.new_scratch_path(spark, "name")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.new_scratch_path(spark, "name") != first_path
    assert scratch.new_scratch_path(spark, "name").startswith(checkpoint_dir)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), write_files(tmp_path, {"notes.txt": "keep me"}))
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "name"
        )
