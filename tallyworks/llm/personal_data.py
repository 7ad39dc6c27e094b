"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at-signs, URL schemes, digit runs and
context keywords. Parsers run only at those positions, to find the value's boundaries and validate it.
"""

from collections import defaultdict
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyworks.llm.anchors import CONTEXT_DETECTORS, FORMAT_DETECTORS, skeleton
from tallyworks.llm.batches import map_texts
from tallyworks.llm.rows import text_or_empty

_DETECTORS = (*FORMAT_DETECTORS, *CONTEXT_DETECTORS)
_SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to the offset of its last character and the detectors that use it."""
    detectors_by_anchor = defaultdict(list)
    for detector_id, detector in enumerate(_DETECTORS):
        for anchor in detector.anchors:
            detectors_by_anchor[anchor].append(detector_id)
    automaton = ahocorasick.Automaton()
    for anchor, detector_ids in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor) - 1, detector_ids))
    automaton.make_automaton()
    return automaton


_AUTOMATON = _build_automaton()


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) of each PII span in a text. See `find_personal_data` for the semantics."""
    candidates, last_ends = [], [0] * len(_DETECTORS)
    for anchor_end, (offset, detector_ids) in _AUTOMATON.iter(skeleton(text)):
        for detector_id in detector_ids:
            if anchor_end - offset >= last_ends[detector_id] and (
                match := _DETECTORS[detector_id].parser(
                    text, anchor_end - offset, last_ends[detector_id]
                )
            ):
                start, last_ends[detector_id], is_valid = match
                if is_valid:
                    candidates.append((start, detector_id, last_ends[detector_id]))
    spans, max_end = [], 0
    for start, detector_id, end in sorted(candidates):
        if detector_id < len(FORMAT_DETECTORS) or end > max_end:
            spans.append((_DETECTORS[detector_id].name, start, end))
        max_end = max(max_end, end)
    return spans


def _scan(texts: pa.Array) -> pa.Array:
    return pa.array(
        [find_pii_spans(text) for text in texts.to_pylist()], pa.list_(_SPAN_ARROW_TYPE)
    )


def _mask_text(text: str, mask: str) -> str | None:
    segments, cursor = [], 0
    for kind, start, end in find_pii_spans(text):
        if start >= cursor:
            segments += [text[cursor:start], mask.format(kind=kind.upper())]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]]) if segments else None


def _redact(mask: str, texts: pa.Array) -> pa.Array:
    """Return the masked texts, with null where no PII was found to avoid sending unchanged texts back to the JVM."""
    return pa.array([_mask_text(text, mask) for text in texts.to_pylist()], pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column with the ``kind``, ``start`` and ``end`` of each PII span.

    Offsets are in code points, and ends are exclusive. Spans are ordered by start, then by detector
    order in `anchors`. Every valid match from `FORMAT_DETECTORS` is reported, so spans of different
    kinds may overlap. Any other match is reported unless an earlier span fully contains it.

    Texts of any length are scanned in full, in linear time, row by row and without a shuffle, so ids
    and duplicate rows don't affect the result. A null or empty text has no spans, and an empty input
    returns no rows.
    """
    return docs.withColumn(
        "personal_data", map_texts(_scan, _SPANS_SCHEMA, text_or_empty())
    )


def redact_personal_data(docs: DataFrame, mask: str = "<{kind}>") -> DataFrame:
    """Replace the spans that `find_personal_data` detects in ``text`` with `mask`.

    Overlapping spans are merged and use the first span's mask. ``{kind}`` in the mask is replaced
    with the kind in uppercase. A null text stays null.
    """
    return docs.withColumn(
        "text",
        coalesce(map_texts(partial(_redact, mask), "string", text_or_empty()), "text"),
    )
