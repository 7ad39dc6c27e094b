"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in
the session's shared directory, so losing an executor never recomputes an earlier stage.
All stages pass through or ignore extra columns, accept duplicate rows, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from tallyworks.llm import jobs, line_dedup, mixing, quality, simhash
from tallyworks.llm.batches import limit_arrow_batches
from tallyworks.llm.rows import wrap_rows, unwrap_rows
from tallyworks.sources.scratch import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Very long texts are evaluated as a whole, using metrics computed in chunks.
    """
    return quality.keep_good(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars`` for shortened texts. No rows are dropped.

    Null and empty texts are unchanged. Every line is checked, even in very long texts.
    """
    limit_arrow_batches(spark)
    cleaned_df = line_dedup.drop_common_lines(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = when(col("n_dropped") > 0, length("text")).cast(
            docs.schema["n_chars"].dataType
        )
        updated_columns["n_chars"] = coalesce(n_chars, "row.n_chars")
    return unwrap_rows(cleaned_df, **updated_columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the smallest ID. Texts with no words form one group.

    Fingerprints use every shingle, even for very long texts.
    """
    limit_arrow_batches(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to meet per-source targets, dropping texts with no words.

    Very long texts are included in full or not at all. Copies keep their ID and are adjacent,
    so the next stage encodes them only once.
    """
    return mixing.sample_rows(docs, jobs.default_mix_config())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the sampled rows into sequences, placing each copy independently. Null text yields only the EOS token.

    Very long texts are split into full-length chunks plus a remainder. Train in ascending sequence ID order:
    IDs are shuffled with the mix seed, so copies of a chunk are no closer together than by chance.
    """
    limit_arrow_batches(spark)
    return jobs.build_packing_report(docs, shuffle_seed=jobs.default_mix_config().seed)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Extra columns are allowed; empty input yields empty output."""
    docs = jobs.load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
