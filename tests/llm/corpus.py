"""A small synthetic corpus of edge-case rows, and helpers for loading rows into Spark."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
FOOTER = "All rights reserved by the owners of this made-up page, now and for ever."
# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "n",
    "first",
    "size",
    "lot",
    "owner",
    "digest",
    "block",
    "number",
    "_block",
    "a.b",
    "c`d",
]

Row = tuple[int | None, str | None, str | None]


def split_words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for None."""
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, line_words: int = 25) -> str:
    """Generate lines of words built from random syllables, mixed with a few stop words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "Mi", "ren", "tu", "é", "sha", "vo", "pli", "dor"]

    def random_word() -> str:
        return (
            rng.choice(["the", "of", "And"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    words = [random_word() for _ in range(n_words)]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def odd_rows() -> list[Row]:
    """Return edge-case (doc_id, text, source) rows with unique IDs."""
    base_text = generate_text(1, 400)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two Words\x01",
        "\n\nÉ é İ ẞ ΣΑΣ no break \U0001f600 é ́ \x1c\x85\x00 it's <|endoftext|>\n",
        "spam " * 90,
        "a b c d e f g h a b c d e f g h x",
        "# * $ % & | < > " * 4,
        generate_text(2, 60).upper(),
        generate_text(3, 9000),
        *[base_text] * 4,
        base_text.replace(" ", "  ").replace("Mi", "mi"),
        *(base_text + " " + generate_text(seed, 1) for seed in range(8)),
        *(f"{generate_text(seed, 30 + seed)}\n{FOOTER}" for seed in range(10, 16)),
        f" {FOOTER.upper()}\r\n{FOOTER}\n",
        *(generate_text(seed, 20 + seed * 3) for seed in range(20, 60)),
    ]
    sources = ["web", "web", "Books", None, "web", "\U0001f600", "￮"]
    return [
        (7 * index - 20, text, sources[index % len(sources)])
        for index, text in enumerate(texts)
    ]


def unruly_rows() -> list[Row]:
    """Return `odd_rows` plus duplicate rows, a duplicate ID with different text, and null IDs."""
    rows = odd_rows()
    null_id_rows = [(None, generate_text(71, 90), "web"), (None, None, None)]
    return [
        *rows,
        rows[0],
        rows[11],
        rows[-1],
        (rows[-2][0], generate_text(70, 80), "web"),
        *null_id_rows,
    ]


def _to_arrow_table(rows: Sequence[Row]) -> pa.Table:
    records = [
        (doc_id, text, "xx", source, None if text is None else len(text))
        for doc_id, text, source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, record)) for record in records],
        DOCUMENTS_SCHEMA,
    )


def write_documents(data_dir: Path, rows: Sequence[Row]) -> str:
    """Write the ``documents`` table round-robin across three Parquet files and return the data directory."""
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            _to_arrow_table(rows[part::3]),
            data_dir / "documents.parquet" / f"part-{part}.parquet",
        )
    return str(data_dir)


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Create a DataFrame from the rows using the ``documents`` schema."""
    return spark.createDataFrame(_to_arrow_table(rows))


def make_documents_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, each set to its own name, and a map column."""
    tags = create_map(lit(1), lit(2)).alias("tags")
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS), tags
    )
