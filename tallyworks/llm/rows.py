"""Shared column expressions for word handling, row keys and passing input columns through operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Return the document join key. It is never null, and sorts by id with null ids last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        doc_id(),
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating `value` once per row however often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def wrap_rows(docs: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so that its column names can't collide with the added `columns`."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, /, **columns: Column) -> DataFrame:
    """Reverse `wrap_rows`. Each of `columns` replaces the column of the same name, or is appended."""
    names = wrapped_df.schema["row"].dataType.names
    row_columns = [
        columns.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return wrapped_df.select(
        *row_columns, *(value.alias(name) for name, value in columns.items())
    )
