"""Deduplicate lines, paragraphs and passages, keeping the earliest occurrence of each.

Texts are split into units, which are lower-cased, whitespace-normalized and hashed. Digests are
grouped across the corpus, and every occurrence except the first by rank is removed from its text.

A passage pasted into the middle of a line changes that line's digest, so sliding-window passages
starting at every word are also units. They are compared in two passes to avoid one digest per word:

1. Each passage selects a shorter word n-gram, its *anchor*, by winnowing (Schleimer et al., 2003).
   Consecutive passages with the same anchor form a *stretch*, which is hashed as one unit.
2. Equal passages have equal anchors, so passages are hashed individually only when an anchor
   occurs in stretches that differ, such as at the boundaries of a copied section.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    first,
    last,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyworks.llm.batches import (
    map_texts,
    mix64,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from tallyworks.llm.rows import wrap_rows, row_key, text_or_empty, unwrap_rows
from tallyworks.operators.lookup import HotKeyLookup
from tallyworks.partitions import compact_partitions
from tallyworks.sources.scratch import scratch_table

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n[ \t\r]*\n"

_CUT_RESULT_SCHEMA = (
    "struct<text string, removed array<struct<start int, end int>>, line_chars bigint>"
)
_SPAN_ARROW_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_UNIT_SCHEMA = "start int, end int, anchor bigint, digest bigint, is_line boolean"
_SPAN_COLUMNS = ["start", "end", "is_line"]

# Half-open word ranges, as arrays of start and stop indices.
_Ranges = tuple[np.ndarray, np.ndarray]


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | (codes >= 9) & (codes <= 13)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask of the integers that differ from their predecessor. The first entry is always True."""
    return values != np.append(~values[:1], values[:-1])


def _window_starts(ranges: _Ranges, window_size: int) -> np.ndarray:
    """Return the start index of every window of `window_size` words that fits inside one of the ranges."""
    starts, stops = ranges
    counts = np.maximum(stops - starts - window_size + 1, 0)
    return (starts - sizes_to_offsets(counts)[:-1]).repeat(counts) + np.arange(
        counts.sum()
    )


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


class _WordBatch:
    """Word boundaries for a batch of texts, concatenated with a space after each text.

    `origins` holds each text's code point offset in the concatenation; `starts` and `ends` hold the word offsets.
    """

    def __init__(self, texts: list[str]):
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts])
        is_space = _is_space(
            np.frombuffer(
                " ".join(["", *texts, ""]).encode("ascii", "replace"), np.uint8
            )
        )
        self.starts, self.ends = (
            np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T.copy()
        )
        # Normalize for hashing: lower-cased words, each followed by a single space.
        lowered = np.frombuffer(
            b" ".join([b"", *(text.lower().encode() for text in texts), b""]), np.uint8
        )
        is_space = _is_space(lowered)
        keep_mask = ~(is_space[1:] & is_space[:-1])
        normalized = lowered[1:][keep_mask]
        space_positions = np.flatnonzero(is_space[1:][keep_mask])
        normalized[space_positions] = 32
        self._plain = normalized.tobytes() + bytes(8)
        self._offsets = np.append(0, space_positions + 1)

    def lots(self, window_size: int) -> np.ndarray:
        """Return a cheap hash of each window of `window_size` words, based on its first eight bytes."""
        starts = self._offsets[:-window_size]
        ends = self._offsets[window_size:]
        prefixes = np.ndarray(len(self._plain) - 7, "<u8", self._plain, strides=1)[
            starts
        ]
        return mix64(
            prefixes << (8 * np.maximum(starts + 8 - ends, 0)).astype(np.uint64)
        )

    def _hashes(self, starts: np.ndarray, stops: np.ndarray, seed: int) -> np.ndarray:
        bounds = zip(
            self._offsets[starts].tolist(), (self._offsets[stops] - 1).tolist()
        )
        return np.array(
            [xxh3_64_intdigest(self._plain[a:b], seed) for a, b in bounds], np.uint64
        ).view(np.int64)

    def units(
        self,
        ranges: _Ranges,
        anchors: _Ranges | None = None,
        *,
        are_lines: bool = False,
    ) -> np.ndarray:
        """Return the text index and `_UNIT_SCHEMA` fields of each range. By default a range is its own anchor."""
        starts = self.starts[ranges[0]]
        ends = self.ends[ranges[1] - 1]
        text_indices = np.searchsorted(self.origins, starts, "right") - 1
        hashes = self._hashes(*(anchors or ranges), seed=0), self._hashes(
            *ranges, seed=1
        )
        text_offsets = self.origins[text_indices]
        return np.column_stack(
            [
                text_indices,
                starts - text_offsets,
                ends - text_offsets,
                *hashes,
                np.full(len(text_indices), are_lines),
            ]
        )


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeated text.

    `separator` is a whitespace regex that ends a line or paragraph. Lines and paragraphs shorter than
    `min_words`, such as headings and stock phrases, recur in unrelated texts and are skipped;
    `line_dedup` removes the very frequent ones. Every window of `passage_words` consecutive words is
    also compared, so a copied section of at least that length is removed in full and a shorter one
    is kept. If `passage_words` is None, only whole lines or paragraphs are compared. `anchor_words`
    affects performance only, never the result.
    """

    separator: str = LINE_SEPARATOR
    min_words: int = 20
    passage_words: int | None = 50
    anchor_words: int = 32

    def __post_init__(self):
        if self.min_words < 1 or not 2 <= self.anchor_words <= (
            self.passage_words or self.anchor_words
        ):
            raise ValueError(
                "a line needs a word, and an anchor from two words up to those of a passage"
            )

    def _stretches(self, words: _WordBatch) -> np.ndarray:
        """Return one unit for each run of consecutive passages that share a minimizer (their anchor)."""
        bounds = np.searchsorted(words.starts, words.origins)
        passage_starts = _window_starts((bounds[:-1], bounds[1:]), self.passage_words)
        anchors = _minimizer_positions(
            words.lots(self.anchor_words), self.passage_words - self.anchor_words + 1
        )[passage_starts]
        is_run_start = _differs_from_previous(anchors)
        stretches = (
            passage_starts[is_run_start],
            passage_starts[np.roll(is_run_start, -1)] + self.passage_words,
        )
        return words.units(
            stretches,
            (anchors[is_run_start], anchors[is_run_start] + self.anchor_words),
        )

    def of(self, texts: list[str]) -> np.ndarray:
        """Return the text index and `_UNIT_SCHEMA` fields of each line and stretch."""
        words = _WordBatch(texts)
        separator = re.compile(self.separator)
        line_starts = []
        for text_offset, text in zip(words.origins.tolist(), texts):
            line_starts += [
                text_offset,
                *(text_offset + match.end() for match in separator.finditer(text)),
            ]
        bounds = np.searchsorted(words.starts, [*line_starts, words.origins[-1]])
        has_min_words = np.diff(bounds) >= self.min_words
        lines = words.units(
            (bounds[:-1][has_min_words], bounds[1:][has_min_words]), are_lines=True
        )
        return (
            np.concatenate([lines, self._stretches(words)])
            if self.passage_words
            else lines
        )

    def passages_in(self, texts: list[str], spans: list[list[dict]]) -> np.ndarray:
        """Return a unit for every passage inside one of its text's spans, in the same format as `of`."""
        words = _WordBatch(texts)
        bounds = [
            (offset + span["start"], offset + span["end"])
            for offset, text_spans in zip(words.origins, spans)
            for span in text_spans
        ]
        passage_starts = _window_starts(
            np.searchsorted(words.starts, bounds).T, self.passage_words
        )
        return words.units((passage_starts, passage_starts + self.passage_words))


def _rank_documents(docs: pa.RecordBatch) -> np.ndarray:
    """Return the dense rank of each document, ordered by ``rank`` and then ``key``."""
    field_ranks = [
        pc.rank(field, tiebreaker="dense")
        for name in ("rank", "key")
        for field in docs[name].flatten()
    ]
    return np.unique(np.column_stack(field_ranks), axis=0, return_inverse=True)[
        1
    ].ravel()


def _emit_units(
    units_of: Callable[..., np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all units. Per batch, at most two distinct units keep each anchor, enough to show that it has variants.

    The rest are resolved locally: they either duplicate an earlier unit in the batch and get a null digest,
    or need a passage-level comparison.
    """
    for docs in rebatch_by_text_size(batches):
        columns = docs.drop_columns(["rank", "key"]).to_pydict().values()
        doc_indices, starts, ends, anchors, digests, is_line = units_of(*columns).T
        sort_keys = _rank_documents(docs)[doc_indices] << 32 | starts
        order = np.lexsort((sort_keys, digests, anchors))
        is_new_anchor = _differs_from_previous(anchors[order])
        is_new_unit = is_new_anchor | _differs_from_previous(digests[order])
        unit_ids = np.cumsum(is_new_unit)
        is_earliest, keeps_anchor = np.empty((2, len(order)), bool)
        is_earliest[order] = (
            sort_keys[order] == sort_keys[order[is_new_unit]][unit_ids - 1]
        )
        keeps_anchor[order] = is_new_unit & (
            unit_ids - np.maximum.accumulate(unit_ids * is_new_anchor) < 2
        )
        yield pa.record_batch(
            {
                **{name: docs[name].take(doc_indices) for name in ("rank", "key")},
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
                "anchor": pa.array(anchors, mask=~keeps_anchor),
                "digest": pa.array(digests, mask=~is_earliest),
                "is_line": is_line.astype(bool),
            }
        )


def _find_duplicate_units(
    texts: DataFrame, units_of: Callable[..., np.ndarray]
) -> DataFrame:
    """Materialize the units that duplicate an earlier one (``is_repeat``) or share an anchor with a different one.

    `units_of` is called with each batch's columns, excluding ``rank`` and ``key``.
    """
    schema = f"{texts.select('rank', 'key').schema.toDDL()}, {_UNIT_SCHEMA}"
    is_resolved = col("anchor").isNull()
    units_df = texts.mapInArrow(partial(_emit_units, units_of), schema)
    # Both windows share a single shuffle and sort.
    anchor_window = Window.partitionBy("anchor", "salt").orderBy(
        "digest", "rank", "key", "start"
    )
    anchor_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digest_window = Window.partitionBy("anchor", "salt", "digest").orderBy(
        "rank", "key", "start"
    )
    flagged_df = (
        units_df.withColumn("salt", when(is_resolved, xxhash64("key", "start")))
        .withColumn(
            "has_variants",
            first("digest").over(anchor_window) != last("digest").over(anchor_window),
        )
        .withColumn(
            "is_repeat", col("digest").isNull() | (F.rank().over(digest_window) > 1)
        )
        .where(is_resolved | col("has_variants") | col("is_repeat"))
    )
    return scratch_table(
        compact_partitions(flagged_df.select("key", *_SPAN_COLUMNS, "is_repeat")),
        free_shuffles=True,
    )


def _spans_by_document(units: DataFrame) -> HotKeyLookup:
    spans = sort_array(collect_set(struct(*_SPAN_COLUMNS)))
    return HotKeyLookup(
        units.groupBy("key").agg(spans.alias("spans"), count("*").alias("n")),
        ["key"],
        "n",
    )


def _merge_spans(spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Merge sorted spans that overlap or are at most one separator character apart."""
    start, end = spans[0]["start"], spans[0]["end"]
    for span in spans:
        if span["start"] > end + 1:
            yield start, end
            start = span["start"]
        end = max(end, span["end"])
    yield start, end


def _expand_to_separators(text: str, spans: list[dict]) -> list[tuple[int, int]]:
    """Merge spans and include each trailing separator, so removal leaves no empty line or double space."""
    return (
        [(start, min(end + 1, len(text))) for start, end in _merge_spans(spans)]
        if spans
        else []
    )


def _remove_spans(
    text: str | None, spans: list[dict] | None
) -> tuple[str | None, list[tuple[int, int]], int]:
    if not spans:
        return None, [], 0
    removed = _expand_to_separators(text, spans)
    line_spans = _expand_to_separators(
        text, [span for span in spans if span["is_line"]]
    )
    bounds = [0, *chain(*removed), len(text)]
    remaining_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining_text, removed, sum(end - start for start, end in line_spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = list(map(_remove_spans, texts.to_pylist(), spans.to_pylist()))
    return pa.array(
        results,
        pa.struct(
            [
                ("text", pa.string()),
                ("removed", pa.list_(_SPAN_ARROW_TYPE)),
                ("line_chars", pa.int64()),
            ]
        ),
    )


def find_repeats(
    docs: DataFrame, units: RepeatConfig = RepeatConfig(), rank: Column | None = None
) -> DataFrame:
    """Return the document ``key``, ``start``, ``end`` and ``is_line`` of each span that duplicates an earlier one.

    Spans may overlap. Occurrences are ordered by `rank` (a number, string or time), then by id, both with nulls last,
    then by text hash and position in the text. At most two occurrences of an anchor per batch are
    compared across batches, so a line or passage that appears in every document does not cause skew.
    """
    rank = lit(0) if rank is None else rank
    rank_key = struct(rank.isNull().alias("missing"), rank.alias("value")).alias("rank")
    texts = docs.select(rank_key, row_key().alias("key"), text_or_empty())
    flagged_df = _find_duplicate_units(texts, units.of)
    if units.passage_words:
        candidates_df = _spans_by_document(flagged_df.where(~col("is_repeat"))).attach(
            texts
        )
        flagged_df = flagged_df.union(
            _find_duplicate_units(
                candidates_df.select(*texts.columns, "spans"), units.passages_in
            )
        )
    return flagged_df.where("is_repeat").drop("is_repeat")


def remove_repeats(
    docs: DataFrame, units: RepeatConfig = RepeatConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove the spans found by `find_repeats` from each ``text`` and list them in ``removed``.

    ``removed`` holds disjoint spans of the original text, as code point offsets with exclusive ends.
    ``line_chars`` counts the code points that line or paragraph deduplication alone would have removed.
    Every row is returned, even if all of its text is removed. Null and empty texts are unchanged, and long
    texts are not truncated. Rows with the same id and text count as one document and get the same result.
    """
    span_lookup = _spans_by_document(find_repeats(docs, units, rank))
    joined_df = span_lookup.attach(wrap_rows(docs, key=row_key()), keep_unmatched=True)
    removal_result = map_texts(
        _remove_spans_batch,
        _CUT_RESULT_SCHEMA,
        when(col("spans").isNotNull(), col("row.text")),
        col("spans"),
    )
    added_columns = {name: col("cut")[name] for name in ("removed", "line_chars")}
    return unwrap_rows(
        joined_df.withColumn("cut", removal_result),
        text=coalesce("cut.text", "row.text"),
        **added_columns,
    )
