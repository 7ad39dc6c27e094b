"""Test helpers for building small tables and comparing Spark results with expected rows."""

import importlib.util
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import lookup, ordered
from tallyworks.operators.corpus import candidates, folded, index
from tallyworks.operators.latency import trials
from tallyworks.operators.mesh import distance, grid
from tallyworks.operators.series import grids
from tallyworks.session import settings
from tallyworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the named table's schema."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def create_data_dir(data_dir: Path, parts: int = 1, **tables: Sequence[tuple]) -> str:
    """Write every table to a data directory, split round-robin across `parts` files. Omitted tables are empty."""
    for name in SCHEMAS:
        for part in range(parts):
            write_rows(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                name,
                tables.get(name, [])[part::parts],
            )
    return str(data_dir)


def write_files(base_dir: Path, contents: Mapping[str, str]) -> str:
    """Write each text to its relative path as UTF-8, without newline translation."""
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    return _table_to_tuples(_to_arrow(result))


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference query from its sibling `_sql` module. Only jobs with exact results have one."""
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query with `run_sql` and return its rows as tuples."""
    return _table_to_tuples(run_sql(query, data_dir))


def _exact_part(value) -> str:
    if isinstance(value, (list, tuple)):
        return f"[{','.join(map(_exact_part, value))}]"
    return "" if isinstance(value, float) else repr(value)


def _is_close(actual, expected, absolute: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, e, absolute) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=absolute
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    absolute: float = 1e-15,
) -> None:
    """Assert that rows match in any order, with floats within a relative tolerance of 1e-9 or within `absolute`."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_exact_part,
    )
    expected_rows = sorted(expected, key=_exact_part)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row, absolute
        ), f"found {row!r:.400}, wanted {expected_row!r:.400}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: str, absolute: float = 1e-15
) -> None:
    """Assert that a result has the same column names, types and rows as the query's output."""
    actual = _to_arrow(result)
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, wanted {_get_column_types(expected)}"
    assert_rows_equal(_table_to_tuples(actual), _table_to_tuples(expected), absolute)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )
    return text.split("\n")[:-1]


class Work(NamedTuple):
    """Input and shuffle write totals for the tasks of a Spark action."""

    rows_read: int
    bytes_shuffled: int


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Work:
    """Run an action and sum the metrics of the stages it triggered."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in {stage for job in jobs for stage in job.stageIds}
    ]
    return Work(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


@contextmanager
def small_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all block, tile and broadcast limits so that small inputs exercise the large-table code paths.

    Also changes the session time zone, since no result should depend on it.
    """
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, conf_overrides):
        patch.setattr(ordered, "BLOCK_SIZE", 7)
        patch.setattr(lookup, "BROADCAST_BYTES", 200)
        patch.setattr(lookup, "LEAST_HOT_ROWS", 1)
        patch.setattr(grids, "CHUNK_POINTS", 5)
        patch.setattr(grid, "TILE_SIDE", 3)
        patch.setattr(distance, "LINE_PIECE", 16)
        patch.setattr(trials, "CURVE_BLOCK_BITS", 7)
        patch.setattr(candidates, "SLICE_SIZE", 2)
        patch.setattr(candidates, "HELD_MEMBERS", 4)
        patch.setattr(index, "SORTED_NAMES", 5)
        patch.setattr(folded, "FAN_IN", 2)
        yield
