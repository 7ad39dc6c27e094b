"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id, udf

from tallyworks.operators.corpus.scoring import term_counts
from tallyworks.operators.lookup import HotKeyLookup, Lookup
from tallyworks.operators.mesh.links import gather_positions
from tallyworks.plans import latency, mesh, retrieval, runs, scoring, series
from tallyworks.session import settings
from tallyworks.sources.corpus_folder import TableCorpus
from tallyworks.sources.store import Store, TableSpec
from tallyworks.sources.tables import load_table


@pytest.fixture
def plan_of(spark, capsys):
    def get_final_plan(df):
        df.collect()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return re.split(
            r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
        )[0]

    return get_final_plan


def test_term_counts_tokenizes_once_without_shuffle(spark, odd_dir, plan_of):
    counts_df = term_counts(load_table(spark, odd_dir, "corpus_files"))
    plan = plan_of(
        counts_df.where(col("word_count") / col("doc_size") > 0).select(
            "file_name", "word"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("sort_array") == 1
    assert "ReadSchema: struct<file_name:string,content:string>" in plan


@pytest.mark.parametrize(
    "job", [scoring.tfidf, scoring.tfidf_report, scoring.tfidf_variant_diff]
)
def test_each_document_is_read_once_regardless_of_vocabulary_size(
    spark, odd_dir, monkeypatch, as_if_large, plan_of, job
):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: read_count.add(1) or text, "string")
    corpus_df = load_table(spark, odd_dir, "corpus_files").select(
        "file_name", count_reads_udf("content").alias("content")
    )
    monkeypatch.setattr(TableCorpus, "documents", lambda _: corpus_df)
    monkeypatch.setattr(
        scoring, "load_texts", lambda *_: corpus_df.toDF("doc_id", "text")
    )
    plan = plan_of(job(spark, odd_dir))
    assert read_count.value == corpus_df.count()
    assert "split(" not in plan and "FullOuter" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(retrieval.top_documents_per_word(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        series.series_derivative,
        series.series_integral,
        series.series_turning_points,
        runs.run_steps,
        runs.power_phases,
    ],
)
def test_sequences_are_scanned_once_and_windowed_by_block(spark, odd_dir, plan_of, job):
    plan = plan_of(job(spark, odd_dir))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert plan.count("FileScan") == 1
    assert windows and all("_block" in window for window in windows)


def test_filters_are_pushed_down_to_scan(spark, odd_dir, plan_of):
    assert "StringStartsWith(line,time = )" in plan_of(runs.run_steps(spark, odd_dir))
    assert "LessThanOrEqual(trial,9)" in plan_of(
        latency.latency_bandwidth_fit(spark, odd_dir)
    )


def test_store_read_uses_two_scans_regardless_of_load_count(spark, tmp_path, plan_of):
    store = Store(spark, str(tmp_path), {"numbers": TableSpec("id bigint", ["id"])})
    for _ in range(4):
        store.commit({"numbers": spark.range(3, numPartitions=1)})
    assert plan_of(store.read("numbers")).count("FileScan") == 2


def test_grid_neighbors_uses_single_shuffle(spark, odd_dir, plan_of):
    assert plan_of(mesh.grid_neighbors(spark, odd_dir)).count("Exchange") == 1


@pytest.mark.parametrize("lookup", [Lookup, HotKeyLookup])
def test_hot_key_does_not_skew_partitions_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, lookup
):
    facts_df = spark.range(0, 9000, numPartitions=6).select(
        expr("if(id % 3 > 0, -1, id)").alias("key")
    )
    joined_df = lookup(facts_df.groupBy("key").count(), ["key"], "count").attach(
        facts_df
    )
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id()).agg(count("*")).collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1500


def test_node_shared_by_all_elements_triggers_skew_join(spark, as_if_large, plan_of):
    ids_df = spark.range(20_000).selectExpr("id", "id div 100000 AS mesh_id")
    elements_df = ids_df.selectExpr(
        "id AS elem_id", "mesh_id", "array(id, 0, 0) AS node_list"
    )
    nodes_df = ids_df.selectExpr(
        "mesh_id", "id AS node_no", "1D AS x", "2D AS y", "3D AS z"
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in plan_of(gather_positions(elements_df, nodes_df))
