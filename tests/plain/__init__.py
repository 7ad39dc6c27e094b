"""Python reference implementations of the jobs, written from their specifications without Spark or SQL.

Each function is named after its job, takes a `Tables` instance and yields the job's expected rows.
"""

import math
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable
from operator import attrgetter

import pyarrow.parquet as pq


class Tables:
    """Expose each table in a data directory as an attribute holding a list of its deduplicated rows."""

    def __init__(self, data_dir: str):
        self._folder = data_dir

    def __getattr__(self, name: str) -> list:
        table = pq.read_table(f"{self._folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return list({repr(row): row_type(**row) for row in table.to_pylist()}.values())


def all_finite(*values: float | None) -> bool:
    """Return True if no value is None, NaN or infinite."""
    return all(value is not None and math.isfinite(value) for value in values)


def group_rows(rows: Iterable, key: str | Callable) -> dict:
    """Group rows by a key function or by a space-separated string of attribute names."""
    groups = defaultdict(list)
    key_func = attrgetter(*key.split()) if isinstance(key, str) else key
    for row in rows:
        groups[key_func(row)].append(row)
    return dict(groups)
