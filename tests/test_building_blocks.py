"""Tests for the skew-safe operators against plain Python reference results."""

import itertools
import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyworks.operators import components, lookup
from tallyworks.operators.components import connected_components
from tallyworks.operators.lookup import Lookup
from tallyworks.operators.ordered import (
    Sequences,
    with_global_row_number,
    with_bounded_windows,
    previous_row,
    running_min,
    running_sum,
    sequence_total,
)
from tallyworks.operators.ranking import exact_medians, with_global_rank
from tests.support import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def sequences():
    rng = Random(3)
    positions_by_key = {
        "hot": sorted(rng.sample(range(-50, 400), 150)),
        "lone": [4],
        "pair": [1, 1000],
    }
    return {
        key: [(key, pos, rng.randint(-9, 9)) for pos in positions]
        for key, positions in positions_by_key.items()
    }


@pytest.fixture(scope="module")
def rows(spark, sequences):
    return spark.createDataFrame(
        list(itertools.chain(*sequences.values())), "key string, place int, value int"
    )


@pytest.mark.parametrize("by_range", [False, True])
def test_ordered_columns_span_block_boundaries(rows, sequences, by_range):
    blocks = (
        Sequences.by_range(rows, ["key"], ["place"])
        if by_range
        else Sequences.by_position(rows, ["key"], "place")
    )
    value = col("value")
    result_df = blocks.with_columns(
        previous=previous_row("place"),
        sum=running_sum(value),
        total=sequence_total(value),
        least=running_min(value),
    ).rows.select("key", "place", "previous.place", "sum", "total", "least")
    expected = []
    for sequence in sequences.values():
        values = [value for _, _, value in sequence]
        for i, (key, pos, _) in enumerate(sequence):
            previous = sequence[i - 1][1] if i else None
            expected.append(
                (
                    key,
                    pos,
                    previous,
                    sum(values[: i + 1]),
                    sum(values),
                    min(values[: i + 1]),
                )
            )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("reach", [1, 20])
def test_bounded_windows_span_block_boundaries(rows, sequences, reach):
    result_df = with_bounded_windows(
        rows,
        ["key"],
        "place",
        reach,
        lambda window: {
            "near": F.sum("value").over(window.rangeBetween(-reach, reach))
        },
    )
    expected = [
        (*row, sum(value for _, pos, value in sequence if abs(pos - row[1]) <= reach))
        for sequence in sequences.values()
        for row in sequence
    ]
    assert_rows_equal(result_df, expected)


def test_global_row_numbers_are_consecutive_and_ordered(rows):
    actual = collect_rows(
        with_global_row_number(rows, ["value", "key", "place"], "number", start=0)
    )
    sorted_rows = sorted(collect_rows(rows), key=lambda row: (row[2], row[0], row[1]))
    assert actual == [(row_number, *row) for row_number, row in enumerate(sorted_rows)]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    scores_df = spark.createDataFrame(
        [("a", 5), ("b", 7), ("c", 7), ("d", 1)], "name string, score int"
    )
    ranked_df = with_global_rank(scores_df, col("score"), "name", "place")
    assert_rows_equal(ranked_df, [("a", 5, 3), ("b", 7, 1), ("c", 7, 1), ("d", 1, 4)])


def test_medians_are_exact(rows, sequences):
    expected = [
        (key, float(statistics.median(row[2] for row in sequence)))
        for key, sequence in sequences.items()
    ]
    assert_rows_equal(
        exact_medians(rows, ["key"], "value").select("key", "median"), expected
    )


@pytest.mark.parametrize("budget", [1, 200, 10**6])
def test_lookup_join_is_independent_of_broadcast_threshold(spark, monkeypatch, budget):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", budget)
    keys = [0] * 100 + list(range(1, 60)) + [None, -1]
    facts_df = spark.createDataFrame([(key,) for key in keys], "key int")
    count_lookup = Lookup(
        facts_df.where("key >= 0").groupBy("key").count(), ["key"], "count"
    )
    expected = [(key, Counter(keys)[key]) for key in keys[:-2]]
    assert_rows_equal(count_lookup.attach(facts_df), expected)
    assert_rows_equal(
        count_lookup.attach(facts_df, keep_unmatched=True),
        [*expected, (None, None), (-1, None)],
    )


def test_connected_components_handles_long_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "CHUNK_EDGES", 50)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(2000, 2000)]
    )
    Random(4).shuffle(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_rows_equal(summary_df, [(0, 400, 401), (1000, 1299, 300), (2000, 2000, 1)])
