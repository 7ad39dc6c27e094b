"""Parquet tables with atomic, multi-table upserts.

Each load is written to new numbered folders and becomes visible only once its commit marker exists.
A load contains only the changed rows, so its cost scales with the change rather than the table;
readers filter out rows superseded by a later load (merge-on-read). Assumes a single writer.
"""

import json
import logging
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyworks.functions.numeric import all_of
from tallyworks.session import run_concurrently
from tallyworks.sources import files

_log = logging.getLogger(__name__)

# A keyed table is compacted once it exceeds this many loads and the later loads reach this fraction
# of the first load's size. This amortizes each compaction over the bytes loaded since the last one.
LOADS_BEFORE_COMPACTION = 32
GROWTH_BEFORE_COMPACTION = 0.5

# Sentinel table keys: each load either overwrites the whole table or only appends to it.
REPLACE = ()
APPEND = None


@dataclass(frozen=True)
class TableSpec:
    """Schema and upsert key of a stored table.

    A load replaces all earlier rows for each `key` it contains. If `owner` is set, the keys loaded
    into the owner table are used instead, so a load can also delete all rows for a key.
    """

    schema: str
    key: Sequence[str] | None
    owner: str | None = None


class _TableSegment(NamedTuple):
    """Metadata for the data written to one table by one load."""

    number: int
    attempt: str
    size: int


class Store:
    """A set of related tables stored under one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, TableSpec]
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        # State cached from the commit markers read so far, shared between a streaming job's thread and readers.
        self._lock = threading.Lock()
        self._n_markers, self._last_load = 0, -1
        self._parts: dict[str, tuple[_TableSegment, ...]] = dict.fromkeys(tables, ())
        self._superseded: list[str] = []

    def last_load(self) -> int:
        """Return the number of the latest committed load, or -1 if there is none."""
        self._live_parts()
        return self._last_load

    def is_empty(self) -> bool:
        """Return whether no load has been committed yet."""
        return self.last_load() < 0

    def commit(
        self, changes: Mapping[str, DataFrame], number: int | None = None
    ) -> None:
        """Atomically commit the changed rows of one or more tables as a single load."""
        self._write(
            changes, self.last_load() + 1 if number is None else number, is_whole=False
        )
        segments = self._live_parts()
        for owner in (
            name
            for name in changes
            if self.tables[name].key and self._owner(name) == name
        ):
            owned_tables = [name for name in self.tables if self._owner(name) == owner]
            base_bytes = sum(
                segment.size for name in owned_tables for segment in segments[name][:1]
            )
            delta_bytes = sum(
                segment.size for name in owned_tables for segment in segments[name][1:]
            )
            if (
                len(segments[owner]) > LOADS_BEFORE_COMPACTION
                and delta_bytes >= GROWTH_BEFORE_COMPACTION * base_bytes
            ):
                self._write(
                    {name: self.read(name) for name in owned_tables},
                    self.last_load(),
                    is_whole=True,
                )

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table's current rows, unaffected by later loads."""
        key = self.tables[name].key
        active = self._live_parts()
        owner = self._owner(name)
        df = self._scan(name, active[name])
        if (
            key
            and active[name]
            and (
                deltas := [
                    seg for seg in active[owner] if seg.number > active[name][0].number
                ]
            )
        ):
            delta_df = self._scan(owner, deltas)
            keys_match = all_of(df[column] == delta_df[column] for column in key)
            df = df.join(
                delta_df, keys_match & (df["_load"] < delta_df["_load"]), "left_anti"
            )
        return df.drop("_load")

    def read_with_replaced(self, name: str) -> DataFrame:
        """Scan a table without filtering out superseded rows. Intended for rows that carry their own version."""
        return self._scan(name, self._live_parts()[name]).drop("_load")

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need. The store's owner is responsible for expiring them."""
        self._live_parts()
        return list(self._superseded)

    def _owner(self, name: str) -> str:
        return self.tables[name].owner or name

    def _path(self, name: str, number: int, attempt: str) -> str:
        return f"{self.folder}/{name}/_load={number}/_attempt={attempt}"

    def _next_marker(self) -> str:
        return f"{self.folder}/_committed/{self._n_markers:012d}"

    def _live_parts(self) -> dict[str, tuple[_TableSegment, ...]]:
        """Return each table's active segments, oldest first. Markers are sequential, so only new ones are read."""
        with self._lock:
            while marker := files.read_marker(self.spark, self._next_marker()):
                load = json.loads(marker)
                for name, size in load["sizes"].items():
                    if load["is_whole"] or self.tables[name].key == REPLACE:
                        self._superseded += [
                            self._path(name, seg.number, seg.attempt)
                            for seg in self._parts[name]
                        ]
                        self._parts[name] = ()
                    self._parts[name] += (
                        _TableSegment(load["number"], load["attempt"], size),
                    )
                self._n_markers, self._last_load = self._n_markers + 1, load["number"]
            return dict(self._parts)

    def _scan(self, name: str, parts: Sequence[_TableSegment]) -> DataFrame:
        """Read the given segments in a single scan, with ``_load`` as a partition column."""
        schema = StructType.fromDDL(
            f"{self.tables[name].schema}, _load bigint, _attempt string"
        )
        if not parts:
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in schema[:-1]]
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{name}"
        )
        paths = (
            files.literal(self._path(name, segment.number, segment.attempt))
            for segment in parts
        )
        return reader.parquet(*paths).drop("_attempt")

    def _write(
        self, table_dfs: Mapping[str, DataFrame], number: int, *, is_whole: bool
    ) -> None:
        attempt = uuid.uuid4().hex

        def write_segment(name: str) -> int:
            schema = StructType.fromDDL(self.tables[name].schema)
            path = self._path(name, number, attempt)
            table_dfs[name].select(
                [col(f.name).cast(f.dataType) for f in schema]
            ).write.parquet(path)
            return files.total_bytes(self.spark, path)

        sizes = dict(
            zip(
                table_dfs,
                run_concurrently(
                    self.spark, [partial(write_segment, name) for name in table_dfs]
                ),
            )
        )
        self._live_parts()
        load = {
            "number": number,
            "attempt": attempt,
            "is_whole": is_whole,
            "sizes": sizes,
        }
        files.write_marker(
            self.spark, f"{self._next_marker()}-{attempt}", json.dumps(load)
        )
        files.rename(
            self.spark, f"{self._next_marker()}-{attempt}", self._next_marker()
        )
        _log.info("stored load %d in %s", number, self.folder)
