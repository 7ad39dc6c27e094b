"""Validation of a score report against an expected baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    when,
)

from tallyworks.functions.keyed_lines import IDF, TF, VALUE_PATTERNS, split_on_last
from tallyworks.operators.corpus import scoring, stages
from tallyworks.operators.lookup import Lookup
from tallyworks.sources.scratch import checkpoint

# Values of the ``side`` column in a comparison.
ACTUAL, EXPECTED = "actual", "expected"
TOLERANCE = 1e-9


def parse_report(lines: DataFrame) -> DataFrame:
    """Parse ``key<TAB>score`` lines into ``key`` and ``score`` columns. The score is null for malformed lines."""
    key, value = split_on_last(col("line"), "\t")
    is_valid = (key != "") & value.rlike(rf"\A{VALUE_PATTERNS[TF]}\z")
    return lines.withColumns(
        {"key": key, "score": when(is_valid, value.cast("double"))}
    )


def saved_and_fresh_idf(lines: DataFrame) -> DataFrame:
    """Return each job's saved IDF stage (expected) and the IDF recomputed from its TF stage (actual)."""
    side = when(col("stage") == TF, ACTUAL).otherwise(EXPECTED).alias("side")
    malformed_line = when(~stages.is_valid_line(), col("line")).alias("line")
    parsed = stages.parse_stage_lines(lines.where(col("stage").isin(TF, IDF)))
    records = checkpoint(
        parsed.select("job_id", "doc", "word", side, "line_no", malformed_line, "score")
    )
    is_valid_tf = (col("side") == ACTUAL) & col("score").isNotNull()
    num_docs = greatest(F.max("num_docs"), lit(1)).alias("num_docs")
    sizes = lines.groupBy("job_id").agg(num_docs, count("*").alias("n"))
    doc_freqs = (
        records.where(is_valid_tf)
        .groupBy("job_id", "word")
        .agg(count_distinct("doc").alias("doc_freq"))
    )
    idf = scoring.with_idf(
        Lookup(sizes, ["job_id"], "n").attach(doc_freqs), col("num_docs")
    ).drop("num_docs", "n")
    recomputed = Lookup(idf, ["job_id", "word"], "doc_freq").attach(
        records.where(is_valid_tf)
    )
    return (
        recomputed.withColumn("score", col("idf"))
        .select(*records.columns)
        .union(records.where(~is_valid_tf))
    )


def find_discrepancies(
    records: DataFrame, keys: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the keys where actual and expected differ, using the last valid line per key on each side.

    ``finding`` is the first match among ``missing``, ``extra``, ``changed`` (beyond the relative
    tolerance) and ``repeated`` (a duplicate key in the expected report).
    """
    expected, actual = col(EXPECTED), col(ACTUAL)
    last_scores = (
        max_by("score", when(col("side") == s, col("line_no"))).alias(s)
        for s in (EXPECTED, ACTUAL)
    )
    finding = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .when(~scoring.is_close(expected, actual, tolerance), "changed")
        .when(col("n_expected") > 1, "repeated")
    )
    return (
        records.where(col("score").isNotNull())
        .groupBy(*keys)
        .agg(*last_scores, count_if(col("side") == EXPECTED).alias("n_expected"))
        .select(*keys, finding.alias("finding"), expected, actual)
        .where(col("finding").isNotNull())
    )


def unreadable_lines(records: DataFrame, comparison_keys: Sequence[str]) -> DataFrame:
    """Return the malformed lines (null score) with their side and line number."""
    return records.where(col("score").isNull()).select(
        *comparison_keys, "side", "line_no", "line"
    )


def verdicts(
    records: DataFrame, discrepancies: DataFrame, comparison_keys: Sequence[str]
) -> DataFrame:
    """Return one row per comparison, with ``passed`` true if it has no discrepancies or malformed lines."""
    flags = records.select(
        *comparison_keys, col("score").isNull().alias("is_unreadable")
    )
    n_findings = count("finding")
    n_unreadable = count_if("is_unreadable")
    return (
        flags.unionByName(
            discrepancies.select(*comparison_keys, "finding"), allowMissingColumns=True
        )
        .groupBy(*comparison_keys)
        .agg(n_findings.alias("n_findings"), n_unreadable.alias("n_unreadable"))
        .withColumn("passed", col("n_findings") + col("n_unreadable") == 0)
    )
