"""Detect and redact credentials using regex patterns and the names they are assigned to."""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from tallyworks.llm.assignments import SECRET_KEYWORDS, find_scored_literals
from tallyworks.llm.batches import map_texts
from tallyworks.llm.rows import text_or_empty

MIN_SCORE = 0.5


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. The full match is reported if its ``value`` group has at least `min_chars`."""

    kind: str
    pattern: re.Pattern
    min_chars: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    SecretPattern("access", re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    SecretPattern("hex", re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
)
# The ``kind`` of findings reported by the assignment lexer.
LITERAL_KIND = "literal"

# A text that fails this prefilter contains no secret pattern or sensitive name, so it can skip the full scan.
_PREFILTER_PATTERN = f"(?i:{'|'.join(SECRET_KEYWORDS)})|AKIA|[0-9a-f]{{24}}"
_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, name string, score double>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("name", pa.string()),
        ("score", pa.float64()),
    ]
)


def _spans(text: str, min_score: float, *, values_only: bool = False) -> list[tuple]:
    findings = [
        (kind, *match.span("value" if values_only else 0), None, 1.0)
        for kind, pattern, min_chars in SECRET_PATTERNS
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_chars
    ]
    findings += [
        (LITERAL_KIND, *literal)
        for literal in find_scored_literals(text)
        if literal.score >= min_score
    ]
    return sorted(findings, key=lambda span: span[1])


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    return zip(indices.tolist(), texts.take(indices).to_pylist())


def _scan(min_score: float, texts: pa.Array) -> pa.Array:
    spans = [[]] * len(texts)
    for index, text in _prefilter_texts(texts):
        spans[index] = _spans(text, min_score)
    return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))


def _redact(min_score: float, mask: str, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for texts skipped by the prefilter."""
    redacted = [None] * len(texts)
    for index, text in _prefilter_texts(texts):
        pieces, cursor = [], 0
        for _, start, end, _, _ in _spans(text, min_score, values_only=True):
            if start >= cursor:
                pieces += [text[cursor:start], mask]
            cursor = max(cursor, end)
        redacted[index] = "".join([*pieces, text[cursor:]])
    return pa.array(redacted, pa.string())


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start``, ``end``, ``name`` and ``score`` of each finding.

    Offsets are in code points, with exclusive ends. Findings are sorted by start, then in
    `SECRET_PATTERNS` order with literals last; findings of different kinds may overlap. Pattern findings
    ignore `min_score` and span the full match, so an assignment starts at its keyword. A literal is
    reported if it scores at least `min_score`, and includes the name it is assigned to.

    Each text is scanned independently and in full, without a shuffle, so ids and duplicate rows
    do not affect the result. A null or empty text has no findings.
    """
    return docs.withColumn(
        "secrets", map_texts(partial(_scan, min_score), _SPANS_SCHEMA, text_or_empty())
    )


def redact_secrets(
    docs: DataFrame, mask: str = "<SECRET>", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace the secrets detected by `find_secrets` in each ``text`` with `mask`.

    Overlapping secrets share one mask. Only the value of an assignment is redacted. Null texts stay null.
    """
    redacted = map_texts(partial(_redact, min_score, mask), "string", text_or_empty())
    return docs.withColumn("text", coalesce(redacted, "text"))


def format_spans(spans: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )
