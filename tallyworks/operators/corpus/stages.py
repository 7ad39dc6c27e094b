"""Parse, validate and resume from the text output that scoring jobs save at each stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    substring_index,
    when,
)

from tallyworks.functions.keyed_lines import (
    DOC_SIZE,
    IDF,
    TF,
    VALUE_PATTERNS,
    WORD_COUNT,
    split_on_last,
)
from tallyworks.operators.corpus import scoring
from tallyworks.operators.lookup import Lookup
from tallyworks.sources.scratch import checkpoint

FOLDER_KEY = ["job_id", "stage"]
_JOB_TERM_KEY = ["job_id", "doc", "word"]


def is_valid_line() -> Column:
    """Return a predicate for the rows that `parse_stage_lines` parsed successfully."""
    return col("status") == "ok"


def parse_stage_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``word@doc<TAB>value`` in ``line`` using the format of the row's ``stage``.

    Adds a ``status`` of ``bad_stage``, ``bad_key``, ``bad_value`` or ``ok``. Only valid rows get ``word``,
    ``doc`` and whichever of ``word_count``, ``doc_size`` and ``score`` apply to their stage.
    """
    stage, value = col("stage"), col("_value")
    raw_key, raw_value = split_on_last(col("line"), "\t")
    word, doc = split_on_last(col("_key"), "@")
    is_valid_value = coalesce(
        *(
            when(stage == name, value.rlike(rf"\A{pattern}\z"))
            for name, pattern in VALUE_PATTERNS.items()
        )
    )
    status = (
        when(~stage.isin(*VALUE_PATTERNS), "bad_stage")
        .when(col("word").isNull() | (col("doc") == ""), "bad_key")
        .when(is_valid_value, "ok")
        .otherwise("bad_value")
    )
    fields = {
        "word": col("word"),
        "doc": col("doc"),
        "word_count": when(
            stage.isin(WORD_COUNT, DOC_SIZE),
            substring_index(value, "/", 1).cast("bigint"),
        ),
        "doc_size": when(
            stage == DOC_SIZE, substring_index(value, "/", -1).cast("bigint")
        ),
        "score": when(stage.isin(TF, IDF), value.cast("double")),
    }
    return (
        lines.withColumns({"_key": raw_key, "_value": raw_value})
        .withColumns({"word": word, "doc": doc})
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            *(
                when(is_valid_line(), field).alias(name)
                for name, field in fields.items()
            ),
        )
    )


def _latest_valid_lines(parsed: DataFrame) -> DataFrame:
    return (
        parsed.where(col("stage").isin(WORD_COUNT, DOC_SIZE) & is_valid_line())
        .groupBy(*_JOB_TERM_KEY, "stage")
        .agg(
            *(
                max_by(name, "line_no").alias(name)
                for name in ("word_count", "doc_size")
            )
        )
    )


def get_saved_counts(parsed: DataFrame) -> DataFrame:
    """Return each job's word counts from the latest stage that has a valid line.

    Lines are deduplicated by word and document, keeping the last. ``doc_size`` is null for jobs
    that only reached WordCount, and ``num_docs`` is the maximum that the job recorded.
    """
    stage = col("stage")
    jobs = parsed.groupBy("job_id").agg(
        F.max("num_docs").alias("num_docs"),
        when(bool_or((stage == DOC_SIZE) & is_valid_line()), DOC_SIZE)
        .otherwise(WORD_COUNT)
        .alias("_furthest"),
        count("*").alias("_lines"),
    )
    latest_counts = (
        Lookup(jobs, ["job_id"], "_lines")
        .attach(_latest_valid_lines(parsed))
        .where(stage == col("_furthest"))
    )
    return latest_counts.drop("_furthest", "_lines")


def resume_scoring(parsed: DataFrame) -> DataFrame:
    """Compute each job's TF-IDF from `get_saved_counts`; ``stage`` identifies each row's source stage."""
    counts = checkpoint(get_saved_counts(parsed))
    counts_without_sizes = counts.where(col("stage") == WORD_COUNT).drop("doc_size")
    counts_with_sizes = scoring.with_doc_sizes(
        counts_without_sizes, ["job_id", "doc"]
    ).unionByName(counts.where(col("stage") == DOC_SIZE))
    doc_freqs = counts.groupBy("job_id", "num_docs", "word").agg(
        count("*").alias("doc_freq")
    )
    weights = scoring.with_idf(doc_freqs, col("num_docs")).drop("num_docs")
    scores = scoring.score(
        counts_with_sizes, Lookup(weights, ["job_id", "word"], "doc_freq")
    )
    return scores.select(
        *_JOB_TERM_KEY, "word_count", "doc_size", "doc_freq", "tfidf", "stage"
    )


def find_incomplete_documents(lines: DataFrame) -> DataFrame:
    """Return the documents in saved DocSize stages whose word counts don't sum to their stated size.

    Scores resumed from such a stage are missing words. ``n_lost`` is relative to the maximum stated
    size, and is negative if the counts exceed it. Documents with conflicting sizes are also reported.
    """
    stated_size = F.max("doc_size")
    counted_size = F.sum("word_count")
    return (
        _latest_valid_lines(parse_stage_lines(lines.where(col("stage") == DOC_SIZE)))
        .groupBy("job_id", "doc")
        .agg(
            stated_size.alias("stated_size"),
            counted_size.alias("counted_size"),
            (stated_size - counted_size).alias("n_lost"),
            (F.min("doc_size") < stated_size).alias("sizes_disagree"),
        )
        .where((col("n_lost") != 0) | col("sizes_disagree"))
    )


def multiply_saved_scores(lines: DataFrame) -> DataFrame:
    """Multiply each job's valid TF and IDF values by key, and count the lines from each stage."""
    stage = col("stage")
    scores = parse_stage_lines(lines.where(stage.isin(TF, IDF))).where(is_valid_line())
    line_counts = count_if(stage == TF).alias("n_tf"), count_if(stage == IDF).alias(
        "n_idf"
    )
    return scoring.combine_scores([scores], _JOB_TERM_KEY, *line_counts)


def build_folder_tables(
    lines: DataFrame, listed_folders: DataFrame, skipped_files: DataFrame
) -> dict[str, DataFrame]:
    """Split stage folder lines into ``entries`` and ``rejected_lines``, with summary statistics in ``folders``.

    Entries are deduplicated to the last valid line per key. Folders in `listed_folders` with no lines get a row of zeros.
    """
    latest_values = max_by(struct("word_count", "doc_size", "score"), "line_no").alias(
        "last"
    )
    parsed = checkpoint(
        parse_stage_lines(lines).withColumn("line", when(~is_valid_line(), col("line")))
    )
    entries = checkpoint(
        parsed.where(is_valid_line())
        .groupBy(*FOLDER_KEY, "doc", "word")
        .agg(
            latest_values,
            F.max("num_docs").alias("num_docs"),
            count("*").alias("n_lines"),
        )
        .select(*FOLDER_KEY, "num_docs", "doc", "word", "last.*", "n_lines")
    )
    rejected = parsed.where(~is_valid_line())
    non_entry_rows = rejected.select(*FOLDER_KEY, "status").unionByName(
        listed_folders, allowMissingColumns=True
    )
    folders = (
        entries.unionByName(non_entry_rows, allowMissingColumns=True)
        .groupBy(*FOLDER_KEY)
        .agg(
            count("doc").alias("n_entries"),
            F.sum(col("n_lines") - 1).alias("n_superseded"),
            count("status").alias("n_rejected"),
            count_distinct("doc").alias("n_docs"),
            count_distinct("word").alias("n_words"),
            F.sum(coalesce("score", col("word_count").cast("double"))).alias(
                "value_sum"
            ),
        )
    )
    return {
        "folders": folders.fillna(0),
        "entries": entries,
        "rejected_lines": rejected,
        "skipped_files": skipped_files,
    }
