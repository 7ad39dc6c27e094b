"""Tests for edit-distance word matching and spelling variant grouping. The misspellings are synthetic."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, permutations, product
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.llm import jobs, near_words, spelling
from tests.llm.corpus import ascii_lower
from tests.support import assert_rows_equal, collect_rows


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def is_within_one_edit(shorter: str, longer: str) -> bool:
    prefix_length = len(commonprefix([shorter, longer]))
    return longer[prefix_length + 1 :] == (
        shorter[prefix_length:]
        if len(longer) > len(shorter)
        else shorter[prefix_length + 1 :]
    )


def reference_pairs(words: Iterable[str]) -> list[tuple[str, str]]:
    return [
        pair
        for pair in combinations(sorted(words, key=lambda word: (len(word), word)), 2)
        if is_within_one_edit(*pair)
    ]


def reference_groups(occurrences: Iterable[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 6 and n >= 5
    }
    neighbours = defaultdict(set)
    corrections = {}
    alphabet = {"", *"".join(counts)}
    for word in counts:
        candidates = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in alphabet
        }
        for neighbour in filter(counts.get, candidates - {word}):
            neighbours[word].add(neighbour)
            neighbours[neighbour].add(word)
    for word, word_neighbours in neighbours.items():
        if (
            counts[
                most_frequent := min(
                    word_neighbours,
                    key=lambda neighbour: (-counts[neighbour], neighbour),
                )
            ]
            >= 5 * counts[word]
        ):
            corrections[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def pairs_of(spark, words: Iterable[str]):
    words_df = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n bigint"
    )
    return near_words.find_near_pairs(words_df).select("word_a", "word_b")


def test_report_matches_reference(spark, corpus):
    expected = reference_groups(
        word for _, text, _ in corpus.rows for word in extract_words(text)
    )
    assert_rows_equal(jobs.spelling_variants(spark, corpus.folder), expected)


def test_corrections_break_ties_by_code_point_and_resolve_to_root(spark):
    counts = {
        "colours": 625,
        "colors": 125,
        "colorz": 25,
        "kolorz": 5,
        "kolorx": 4,
        "color": 999,
        "solitary": 5,
    }
    counts |= {
        "éclair": 25,
        "zclair": 25,
        "aclair": 5,
        "bclair": 6,
        "olcours": 5,
        None: 9,
        "": 9,
    }
    occurrences_df = spark.createDataFrame(
        [(word, 0) for word in Counter(counts).elements()], "word string, n int"
    )
    expected = [
        ("colours", None, "colours", 625, 1, None),
        ("colors", "colours", "colours", 125, 2, 625),
        ("colorz", "colors", "colours", 25, 2, 125),
        ("kolorz", "colorz", "colours", 5, 1, 25),
        ("olcours", None, "olcours", 5, 0, None),
        ("solitary", None, "solitary", 5, 0, None),
        ("éclair", None, "éclair", 25, 3, None),
        ("zclair", None, "zclair", 25, 3, None),
        ("aclair", "zclair", "zclair", 5, 3, 25),
        ("bclair", None, "bclair", 6, 3, None),
    ]
    assert_rows_equal(spelling.group_variants(occurrences_df), expected)


def test_signatures_cover_pairs_within_two_letters_with_few_false_positives(spark):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(8, 9)))
        for _ in range(200)
    }
    edits = product(sorted(words)[:30], [0, 5], "aé", [0, 1])
    words |= {
        word[:i] + letter + word[i + n_deleted :]
        for word, i, letter, n_deleted in edits
    }
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    signatures_by_word = {
        word: set(keys)
        for word, keys in collect_rows(
            words_df.select("word", near_words.signatures(col("word")))
        )
    }
    candidate_pairs = {
        (a, b)
        for a, b in combinations(words, 2)
        if signatures_by_word[a] & signatures_by_word[b]
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(words, 2)
        if len(a + b) - 2 * (Counter(a) & Counter(b)).total() <= 2
    }
    assert (
        similar_pairs <= candidate_pairs and len(candidate_pairs) < len(words) ** 2 / 20
    )


@pytest.mark.parametrize("bucket_words", [2, 64])
def test_finds_all_pairs_in_dense_vocabulary(
    spark, monkeypatch, tight_limits, bucket_words
):
    monkeypatch.setattr(near_words, "BUCKET_WORDS", bucket_words)
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aé\U0001f600", repeat=length)
    ]
    assert_rows_equal(pairs_of(spark, words), reference_pairs(words))


def test_anagrams_do_not_cause_bucket_skew(spark, monkeypatch):
    max_bucket_sizes = []
    original_candidates = near_words._candidates

    def spy_candidates(members_df):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return original_candidates(members_df)

    monkeypatch.setattr(near_words, "_candidates", spy_candidates)
    words = ["onelongstem" + "".join(letters) for letters in permutations("abcdefg")]
    assert_rows_equal(
        pairs_of(spark, [*words, "onelongstemabcdefh"]),
        [("onelongstemabcdefg", "onelongstemabcdefh")],
    )
    assert (
        len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= near_words.BUCKET_WORDS
    )


def test_long_words_are_compared_without_truncation(spark):
    stem = "abcdé" * 40_000
    words = [
        stem,
        stem + "x",
        "x" + stem,
        stem[:-1] + "y",
        stem[:777] + stem[778:],
        "ba" + stem[2:],
        stem + "xy",
    ]
    assert sorted(collect_rows(pairs_of(spark, words))) == sorted(
        reference_pairs(words)
    )
