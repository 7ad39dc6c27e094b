"""Tests for source mixing and for assigning blocks to shards by recursive splitting."""

import math
from collections import Counter, defaultdict
from itertools import cycle
from statistics import pvariance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_set, lit

from tallyworks.llm import jobs, mixing
from tests.llm.corpus import documents, generate_text, split_words


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    report = jobs.source_mix(spark, corpus.folder).collect()
    sizes = Counter()
    expected = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in corpus.rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in report) == Counter(
        expected
    )
    for _, source, size in expected:
        sizes[source] += size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        max_size = max(
            size * n
            for (_, doc_source, size), n in Counter(expected).items()
            if doc_source == source
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max_size / 2


@pytest.mark.parametrize(
    "population, marked, draws",
    [(12, 5, 7), (10, 9, 8), (5000, 2000, 1500), (9, 9, 4), (9, 3, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    arguments = (lit(value).cast("bigint") for value in (population, marked, draws))
    observed_counts = dict(
        spark.range(4000)
        .groupBy(mixing.sample_hypergeometric(*arguments, col("id")))
        .count()
        .collect()
    )
    cdf_diff, ks_statistic = 0.0, 0.0
    for value in range(min(marked, draws) + 1):
        n_combinations = math.comb(marked, value) * math.comb(
            population - marked, draws - value
        )
        assert n_combinations or value not in observed_counts
        cdf_diff += observed_counts.get(value, 0) / 4000 - n_combinations / math.comb(
            population, draws
        )
        ks_statistic = max(ks_statistic, abs(cdf_diff))
    assert ks_statistic < 0.03


def test_assigns_each_block_once_and_fills_shards_exactly(spark, tight_limits):
    quotas = {1: 700, 2: 250, 3: 0, 4: 1, 5: 86}
    sources_df = spark.createDataFrame(
        list(quotas.items()), "source_no int, n_blocks bigint"
    )
    assignments = mixing.assign_blocks_to_shards(
        sources_df, n_shards=11, shard_blocks=100, seed=3
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, n in quotas.items() for block in range(n)
    ]
    assert Counter(row.shard for row in assignments) == {
        **dict.fromkeys(range(10), 100),
        10: 37,
    }
    shares = Counter(
        row.shard for row in assignments if row.source_no == 1 and row.shard < 10
    )
    assert len(set(shares.values())) > 3 and all(
        50 < share < 85 for share in shares.values()
    )


def test_independent_bundles_match_global_shuffle_distribution(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUNDLE_SOURCES", 4)
    quotas = {**dict.fromkeys([*range(1, 31), *range(90, 100)], 100), 57: 2000}
    sources_df = spark.createDataFrame(
        list(quotas.items()), "source_no int, n_blocks bigint"
    )
    assignments = mixing.assign_blocks_to_shards(
        sources_df, n_shards=200, shard_blocks=30, seed=1
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        (source, block) for source, n in quotas.items() for block in range(n)
    )
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(200), 30)
    for source_subset in ({57}, set(range(3, 23)), set(range(2, 100, 2))):
        counts = Counter(
            row.shard for row in assignments if row.source_no in source_subset
        )
        assert pvariance(counts[shard] for shard in range(200)) == pytest.approx(
            30 * (1 / 3) * (2 / 3), rel=0.3
        )


def test_quota_row_size_is_bounded_regardless_of_source_count(spark):
    sources_df = spark.range(1, 100_001).select(
        col("id").alias("source_no"), lit(3).cast("bigint").alias("n_blocks")
    )
    total_blocks = aggregate(
        "quotas.count", lit(0).cast("bigint"), lambda total, count: total + count
    )
    max_quotas_per_row, totals = (
        mixing._allocate_bundle_quotas(sources_df, 100_000)
        .agg(F.max(F.size("quotas")), collect_set(total_blocks))
        .first()
    )
    assert max_quotas_per_row == mixing.BUNDLE_SOURCES + 8 and totals == [300_000]


def test_meets_targets_with_many_sources(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id**2 % 97), f"site {doc_id % 1500}")
        for doc_id in range(3000)
    ]
    rows += [(doc_id, "word " * 40, None) for doc_id in range(3000, 4500)]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    plan = mixing.plan_mix(documents(spark, rows), jobs.default_mix_config())
    targets = dict(plan.documents.select("key.source", "target").distinct().collect())
    assert targets == pytest.approx(reference_targets(sizes))
    sampled_sizes = Counter(
        dict(
            plan.draws.join(plan.documents, "key")
            .groupBy("key.source")
            .sum("size")
            .collect()
        )
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 97 / 2
        for source, target in targets.items()
    )


@pytest.mark.parametrize(
    "weights, targets",
    [
        ([3e300, 1e300, math.nan, math.inf], [150, 50, 0, 0]),
        ([9e-300, 1e-300, None, -1.0], [150, 50, 0, 0]),
        ([1.0, 0.0, 0.0, 0.0], [150, 0, 0, 0]),
        ([0.0, 0.0, 0.0, 0.0], [0, 0, 0, 0]),
    ],
)
def test_handles_extreme_weights_and_ignores_invalid_weights(spark, weights, targets):
    sources_df = spark.createDataFrame(
        [(100, weight) for weight in weights], "source_size bigint, given double"
    )
    targets_df = mixing._with_target_sizes(
        sources_df.coalesce(1),
        mixing.MixConfig(col("given"), volume=0.5, max_epochs=1.5),
    )
    assert [row.target for row in targets_df.collect()] == pytest.approx(targets)


def test_shards_are_full_shuffled_and_independent_of_partitioning(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), "abbbc"[doc_id % 5])
        for doc_id in range(500)
    ]
    weights = mixing.named_weights({"a": 1, "b": 1})
    config = mixing.MixConfig(
        weights, volume=0.8, max_epochs=2.5, block_words=20, shard_blocks=25
    )
    mixes = [
        mixing.mix_sources(
            documents(spark, rows).repartition(n_partitions), config
        ).collect()
        for n_partitions in (1, 7)
    ]
    assert mixes[0] == mixes[1]
    assert Counter(row.source for row in mixes[0]) == {"a": 200, "b": 200}
    assert len({(row.doc_id, row.epoch) for row in mixes[0]}) == 400
    shards = defaultdict(list)
    for row in mixes[0]:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert [row.position for row in shard_rows] == list(range(50))
        assert (
            sum(
                row.source != next_row.source
                for row, next_row in zip(shard_rows, shard_rows[1:])
            )
            > 8
        )
