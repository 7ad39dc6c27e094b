"""Jobs that compute TF-IDF in stages persisted as text, or consume stages written by other jobs.

Jobs that consume stages take a directory containing the ``stage_lines`` table,
``<job>/<stage>/<part files>``, or a single job's stages. A job's corpus size is read from the
``num_docs`` file next to its stages, falling back to the `num_docs` argument.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyworks.functions.keyed_lines import (
    DOC_SIZE,
    TFIDF,
    WORD_COUNT,
    has_delimiter,
    build_composite_key,
    format_keyed_line,
)
from tallyworks.functions.text import space_tokens
from tallyworks.operators.corpus import comparison, scoring, stages
from tallyworks.session import run_concurrently
from tallyworks.sources import files
from tallyworks.sources.corpus_folder import Corpus, open_corpus
from tallyworks.sources.keyed_text import read_counts, write_counts, write_report
from tallyworks.sources.listing import list_folder, path_segment
from tallyworks.sources.scratch import checkpoint, new_scratch_path, scratch_table
from tallyworks.sources.stage_folders import (
    CORPUS_SIZE_FILE,
    load_stage_folders,
    load_stage_lines,
)
from tallyworks.sources.store import Store, TableSpec
from tallyworks.sources.tables import write_table
from tallyworks.sources.text_files import (
    read_lines,
    read_numbered_lines,
    to_unordered_lines,
    write_lines,
)

_log = logging.getLogger(__name__)

_COUNT = ["word_count"]
_COUNT_AND_SIZE = ["word_count", "doc_size"]


def _stage_folder_table(columns: str) -> TableSpec:
    return TableSpec(
        f"job_id bigint, stage string, {columns}", stages.FOLDER_KEY, owner="folders"
    )


FOLDER_TABLES = {
    "folders": _stage_folder_table(
        "n_entries bigint, n_superseded bigint, n_rejected bigint, n_docs bigint, n_words bigint, value_sum double"
    ),
    "entries": _stage_folder_table(
        "num_docs bigint, doc string, word string, word_count bigint, doc_size bigint, score double"
    ),
    "rejected_lines": _stage_folder_table(
        "part_file string, position bigint, status string, line string"
    ),
    "skipped_files": _stage_folder_table("file_name string"),
}


def _export_word_counts(
    corpus: Corpus, counts: DataFrame, num_docs: int, output: str
) -> None:
    """Write the WordCount stage, the corpus size needed to resume from it, and the lists of excluded files."""
    spark = counts.sparkSession
    is_rejected = has_delimiter(col("file_name"))
    run_concurrently(
        spark,
        [
            lambda: write_table(
                corpus.documents().select("file_name").where(is_rejected),
                f"{output}/rejected_files",
            ),
            lambda: write_table(corpus.skipped_files(), f"{output}/skipped_files"),
            lambda: write_counts(
                counts.where(~is_rejected), f"{output}/{WORD_COUNT}", _COUNT
            ),
        ],
    )
    files.write_marker(spark, f"{output}/{CORPUS_SIZE_FILE}", f"{num_docs}\n")


class StagedScoring:
    """Resumable TF-IDF pipeline with three text stages in one directory, each reading the previous one's output.

    A run records its ID and the corpus size and fingerprint before writing any data, then writes a
    completion marker with that ID after each stage. A resumed run therefore never reuses a stage that
    is partially written, belongs to another run, or was computed from a corpus that has since changed.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str):
        self._spark = spark
        self._folder = folder
        self._corpus = open_corpus(spark, source)

    def run(self, *, resume: bool = False) -> DataFrame:
        """Write the stages, skipping completed ones if `resume` is set, and return the saved scores."""
        run_id, num_docs = self._begin(resume)
        get_scores = cache(lambda: self._scores(num_docs))
        stage_writers = {
            WORD_COUNT: lambda: self._write_counts(num_docs),
            DOC_SIZE: self._write_sizes,
            TFIDF: lambda: write_report(get_scores(), f"{self._folder}/{TFIDF}"),
        }
        for stage, write_stage in stage_writers.items():
            marker_path = f"{self._folder}/{stage}/_COMPLETE-{run_id}"
            if not files.exists(self._spark, marker_path):
                _log.info("writing stage %s", stage)
                write_stage()
                files.write_marker(self._spark, marker_path)
        return get_scores().select("file_name", "word", *_COUNT_AND_SIZE, "tfidf")

    def _begin(self, resume: bool) -> tuple[str, int]:
        spark = self._spark
        metadata_path = f"{self._folder}/_RUN"
        corpus_signature = run_concurrently(
            spark, [self._corpus.count, self._corpus.fingerprint]
        )
        run_metadata = json.loads(
            resume and files.read_marker(spark, metadata_path) or "{}"
        )
        if run_metadata.get("corpus") != corpus_signature:
            run_metadata = {"id": uuid.uuid4().hex, "corpus": corpus_signature}
            files.write_marker(spark, metadata_path, json.dumps(run_metadata))
        return run_metadata["id"], corpus_signature[0]

    def _write_counts(self, num_docs: int) -> None:
        """Write word counts, computed within a single row for small files and summed across splits for large ones."""
        small_files, splits = self._corpus.in_splits()
        small_file_counts = scoring.term_counts(
            small_files, tokenizer=space_tokens
        ).drop("doc_size")
        large_file_counts = scoring.line_term_counts(to_unordered_lines(splits))
        counts = small_file_counts.union(
            large_file_counts.select(path_segment(col("path"), -1), "word", *_COUNT)
        )
        _export_word_counts(self._corpus, counts, num_docs, self._folder)

    def _write_sizes(self) -> None:
        counts = read_counts(self._spark, f"{self._folder}/{WORD_COUNT}", _COUNT)
        counts_with_sizes = scoring.with_doc_sizes(counts, ["file_name"])
        write_counts(counts_with_sizes, f"{self._folder}/{DOC_SIZE}", _COUNT_AND_SIZE)

    def _scores(self, num_docs: int) -> DataFrame:
        counts = scratch_table(
            read_counts(self._spark, f"{self._folder}/{DOC_SIZE}", _COUNT_AND_SIZE)
        )
        return scoring.score_counts(
            counts, num_docs, scoring.document_frequencies(counts)
        )


def tfidf_staged(
    spark: SparkSession, data_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Compute TF-IDF for a corpus directory in three persisted text stages, splitting lines on single spaces.

    Overwrites ``WordCount``, ``DocSize`` and ``TFIDF`` under `output`; `resume` reuses the stages
    that an interrupted run completed. Files whose names contain ``@``, a tab or a line break count
    towards the corpus size but are not scored, and are listed in ``rejected_files``. There is no
    file size limit.
    """
    return StagedScoring(
        spark, data_dir, output or new_scratch_path(spark, "stages")
    ).run(resume=resume)


def write_keyed_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export word counts as ``word@file<TAB>count`` lines in ``<output>/WordCount``, and return the lines.

    Files whose names contain a delimiter would make a line ambiguous, so they are listed in
    ``<output>/rejected_files`` instead.
    """
    corpus = open_corpus(spark, data_dir)
    output = output or new_scratch_path(spark, "counts")
    _export_word_counts(
        corpus, scoring.term_counts(corpus.documents()), corpus.count(), output
    )
    return read_lines(spark, f"{output}/{WORD_COUNT}")


def read_keyed_text(spark: SparkSession, data_dir: str, num_docs: int = 0) -> DataFrame:
    """Parse saved stage lines into typed columns, with a validation status for each line."""
    return stages.parse_stage_lines(load_stage_lines(spark, data_dir, num_docs)).drop(
        "num_docs", "line"
    )


def stage_size_audit(
    spark: SparkSession, data_dir: str, num_docs: int = 0
) -> DataFrame:
    """Find documents with missing lines in a saved DocSize stage, as a check before resuming from it."""
    return stages.find_incomplete_documents(load_stage_lines(spark, data_dir, num_docs))


def combine_scores(spark: SparkSession, data_dir: str, num_docs: int = 0) -> DataFrame:
    """Multiply saved TF and IDF values by key, keeping keys that appear in only one of the stages."""
    return stages.multiply_saved_scores(load_stage_lines(spark, data_dir, num_docs))


def _has_part_files(spark: SparkSession, folder: str) -> bool:
    is_part_file = col("name").startswith("part-")
    return (
        files.exists(spark, folder)
        and not list_folder(spark, folder).where(is_part_file).isEmpty()
    )


def tfidf_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, num_docs: int = 0
) -> DataFrame:
    """Resume each interrupted scoring job from its last saved stage, without reading its corpus.

    Overwrites three directories under `output`: ``rejected_lines``, ``DocSize`` for the jobs that
    lacked it, and every job's ``TFIDF`` report. A job without a positive corpus size gets null
    scores, which are left blank in its report.
    """
    output = output or new_scratch_path(spark, "resumed")
    if any(
        _has_part_files(spark, f"{output}/{stage}") for stage in (WORD_COUNT, DOC_SIZE)
    ):
        raise FileExistsError(
            f"{output!r} holds a job's own stages; resume into another folder"
        )
    parsed_lines = stages.parse_stage_lines(load_stage_lines(spark, data_dir, num_docs))
    rejected_lines = parsed_lines.where(
        col("stage").isin(WORD_COUNT, DOC_SIZE) & ~stages.is_valid_line()
    ).select("job_id", "stage", "line_no", "status", "line")
    scores = checkpoint(stages.resume_scoring(parsed_lines))
    new_doc_sizes = scores.where(col("stage") == WORD_COUNT).hint("rebalance", "job_id")
    doc_size_line = format_keyed_line(
        build_composite_key("word", "doc"), *_COUNT_AND_SIZE
    )
    run_concurrently(
        spark,
        [
            lambda: write_table(rejected_lines, f"{output}/rejected_lines"),
            lambda: write_lines(
                new_doc_sizes,
                doc_size_line,
                f"{output}/{DOC_SIZE}",
                partition_by=["job_id"],
            ),
            lambda: write_report(scores, f"{output}/{TFIDF}", "doc", per=["job_id"]),
        ],
    )
    return scores.drop("stage")


def stage_folder_load(
    spark: SparkSession, data_dir: str, output: str | None = None, num_docs: int = 0
) -> DataFrame:
    """Load other jobs' stage directories into the tables stored in `output`, and return a summary of each.

    Valid lines are parsed into ``entries`` and deduplicated, keeping the last line per key. Invalid lines
    go to ``rejected_lines`` with their part file and position, and hidden files are listed in ``skipped_files``.
    Reloading a directory replaces its rows, even if it is now empty. Source directories are never modified.
    """
    store = Store(spark, output or new_scratch_path(spark, "stages"), FOLDER_TABLES)
    store.commit(
        stages.build_folder_tables(*load_stage_folders(spark, data_dir, num_docs))
    )
    return store.read("folders")


def _drop_log_lines(lines: DataFrame, log_prefixes: Sequence[str]) -> DataFrame:
    for prefix in log_prefixes:
        lines = lines.where(col("line").isNull() | ~col("line").startswith(prefix))
    return lines


def _write_comparison(
    actual_and_expected: DataFrame,
    per: Sequence[str],
    keys: Sequence[str],
    tolerance: float,
    output: str | None,
) -> DataFrame:
    spark = actual_and_expected.sparkSession
    output = output or new_scratch_path(spark, "comparison")
    discrepancies = write_table(
        comparison.find_discrepancies(actual_and_expected, [*per, *keys], tolerance),
        f"{output}/findings",
    )
    run_concurrently(
        spark,
        [
            lambda: write_table(
                comparison.unreadable_lines(actual_and_expected, per),
                f"{output}/unreadable_lines",
            ),
            lambda: write_table(
                comparison.verdicts(actual_and_expected, discrepancies, per),
                f"{output}/verdicts",
            ),
        ],
    )
    return discrepancies


def report_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tolerance: float = comparison.TOLERANCE,
    log_prefixes: Sequence[str] = (),
    num_docs: int = 0,
) -> DataFrame:
    """Validate each job's saved IDF stage against weights recomputed from its TF stage.

    Returns the discrepancies, and overwrites ``findings``, ``unreadable_lines`` and the per-job
    ``verdicts`` under `output`. Lines that start with any of the `log_prefixes` are ignored.
    """
    lines = _drop_log_lines(load_stage_lines(spark, data_dir, num_docs), log_prefixes)
    return _write_comparison(
        comparison.saved_and_fresh_idf(lines),
        ["job_id"],
        ["doc", "word"],
        tolerance,
        output,
    )


def compare_reports(
    spark: SparkSession,
    report: str,
    known_good: str,
    output: str | None = None,
    tolerance: float = comparison.TOLERANCE,
    log_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Compare a report of ``key<TAB>score`` lines with a known-good one; each is a file or a directory of part files.

    Returns the discrepancies and writes the same tables as `report_comparison`, with a single ``verdicts`` row.
    """

    def read_report(side: str, path: str) -> DataFrame:
        if not files.exists(spark, path):
            raise FileNotFoundError(f"report not found: {path!r}")
        return read_numbered_lines(spark, files.literal(path)).withColumn(
            "side", lit(side)
        )

    lines = read_report(comparison.ACTUAL, report).union(
        read_report(comparison.EXPECTED, known_good)
    )
    actual_and_expected = comparison.parse_report(_drop_log_lines(lines, log_prefixes))
    return _write_comparison(actual_and_expected, [], ["key"], tolerance, output)
