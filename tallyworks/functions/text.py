"""Line splitting and tokenization.

The tokenizers do not fold case, strip punctuation or normalize Unicode. Null text yields a null array.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    flatten,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    split,
    transform,
    when,
)

Tokenizer = Callable[[Column], Column]

_WHITESPACE = " \t\n\x0b\f\r"
_CONTROL_CHARACTERS = "".join(map(chr, range(0x20)))
_CONTROL_INSIDE_WORD = r"[\x00-\x08\x0E-\x1F]"
_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Returns null instead of ``''``, which costs an exception per row to cast."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _empty_string_array() -> Column:
    return array().cast("array<string>")


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of ASCII whitespace and trim control characters from each token.

    Leading whitespace and empty text each produce an empty token. Trailing whitespace does not,
    so whitespace-only text yields an empty array.
    """
    tokens = split(rtrim(text, lit(_WHITESPACE)), r"\s+")
    trimmed = transform(tokens, lambda token: btrim(token, lit(_CONTROL_CHARACTERS)))
    return (
        when(text.rlike(r"\A\s++\z"), _empty_string_array())
        .when(text.rlike(_CONTROL_INSIDE_WORD), trimmed)
        .otherwise(tokens)
    )


def search_words(text: Column) -> Column:
    """Return the non-empty tokens from `whitespace_tokens`, in order."""
    return array_remove(whitespace_tokens(text), "")


def text_lines(text: Column, *, keep_ends: bool = False) -> Column:
    """Split on LF, CRLF or a lone CR. A trailing terminator adds no extra line, and ``''`` yields no lines."""
    return regexp_extract_all(text, lit(_LINE), 0 if keep_ends else 1)


def split_at_spaces(line: Column) -> Column:
    """Split a line on each space, dropping only trailing empty tokens.

    Consecutive spaces and an empty line produce empty tokens. Tabs are not treated as delimiters.
    """
    stripped = rtrim(line)
    return when((stripped == "") & (line != ""), _empty_string_array()).otherwise(
        split(stripped, " ")
    )


def space_tokens(text: Column) -> Column:
    """Tokenize each line with `split_at_spaces` and flatten the result."""
    return flatten(transform(text_lines(text), split_at_spaces))
