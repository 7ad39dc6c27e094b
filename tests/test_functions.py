"""Tests for tokenizers, line parsers and number formatting."""

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import array, col

from tallyworks.functions.log_lines import COUNTER, megahertz
from tallyworks.functions.numeric import array_median, array_stddev, six_decimals
from tallyworks.functions.text import space_tokens, text_lines, whitespace_tokens
from tests.support import assert_rows_equal

# Each case is (text, tokens split on runs of whitespace, tokens split on single spaces).
TOKENIZATION_CASES = [
    ("a b\n", ["a", "b"], ["a", "b"]),
    (" a b", ["", "a", "b"], ["", "a", "b"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    ("a\n\nb", ["a", "b"], ["a", "", "b"]),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\r\nb \n", ["a", "b"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("\x01a \x02", ["a", ""], ["\x01a", "\x02"]),
    ("", [""], []),
    (" ", [], []),
    ("\n", [], [""]),
    (None, None, None),
]


def apply(spark, column_fn, values, value_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def split_without_trailing_empty(pattern, text):
    tokens = re.split(pattern, text)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def test_tokenizers_on_edge_cases(spark):
    texts, expected_whitespace_tokens, expected_space_tokens = map(
        list, zip(*TOKENIZATION_CASES)
    )
    assert apply(spark, whitespace_tokens, texts) == expected_whitespace_tokens
    assert apply(spark, space_tokens, texts) == expected_space_tokens


def test_tokenizers_on_random_texts(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("ab  \t\n\r\x0b\x00\x1f\x85\u2028", k=rng.randint(0, 8)))
        for _ in range(3000)
    ]
    trim_chars = "".join(map(chr, range(0x21)))
    expected_lines = [
        [line.decode() for line in text.encode().splitlines()] for text in texts
    ]
    assert apply(spark, text_lines, texts) == expected_lines
    assert apply(spark, space_tokens, texts) == [
        [word for line in lines for word in split_without_trailing_empty(" ", line)]
        for lines in expected_lines
    ]
    assert apply(spark, whitespace_tokens, texts) == [
        [
            word.strip(trim_chars)
            for word in split_without_trailing_empty("[ \t-\r]+", text)
        ]
        for text in texts
    ]


def test_six_decimals_matches_c_printf(spark):
    rng = Random(2)
    values = [
        0.0,
        0.0078125,
        0.0234375,
        -1e-9,
        0.9999995,
        0.99999951,
        5e-7,
        1.5e-6,
        1e15 + 0.5,
        1e19,
    ]
    values += [
        -0.0,
        -2.9999999,
        2**30 + 0.0078125,
        123456789012.3456,
        2.0**62,
        -1999999999.9999998,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(9, 17) for _ in range(1000)]
    values += [
        (rng.randrange(10 ** rng.randint(1, 9)) + 0.5) / 1e6 for _ in range(3000)
    ]
    values += [rng.uniform(-1e4, 1e4) for _ in range(1000)]
    assert apply(spark, six_decimals, [*values, None], "double") == [
        *(f"{value:f}" for value in values),
        None,
    ]


def test_array_statistics(spark):
    arrays = [[float(n) for n in range(1, 10)], [0.1] * 3, [4.0, 1.0], []]
    assert apply(spark, array_median, arrays, "array<double>") == [5.0, 0.1, 2.5, None]
    assert apply(spark, array_stddev, arrays, "array<double>") == [
        pytest.approx(math.sqrt(60 / 9)),
        0.0,
        1.5,
        None,
    ]


def test_parses_frequency_from_run_name(spark):
    expected = {
        "1.6ghz": 1600,
        "2GHz": 2000,
        "900Mhz": 900,
        "1.0005ghz": 1001,
        "0.4mhz": 0,
    }
    expected |= dict.fromkeys(
        ["ondemand", "ghz", "-1ghz", "1ghz\n", "1e3mhz", f"{'9' * 50}ghz"]
    )
    assert apply(spark, megahertz, expected) == list(expected.values())


def test_line_parser_requires_full_match(spark):
    expected = dict.fromkeys(["0 1 2", "0 01 2\r"], [0, 1, 2])
    expected |= dict.fromkeys(
        [None, "", "0 1 2\r\r", "0 1 2\n", "0  1 2", "0 1 2 3", "0 1 x"], [None] * 3
    )
    assert apply(
        spark, lambda line: array(*COUNTER.parse(line).values()), expected
    ) == list(expected.values())


@pytest.mark.parametrize(
    "other", [[], [(1, 2.0), (1, 2.0)], [(1, 2.0000001)], [(1, None)], [(2, 2.0)]]
)
def test_assert_rows_equal_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([(1, 2.0)], other)
