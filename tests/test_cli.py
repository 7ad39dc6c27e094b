"""Tests for the command-line interface."""

import pytest

from tallyworks.cli import build_parser, main
from tests.support import assert_rows_equal, write_files, read_output_lines


@pytest.mark.parametrize(
    "arguments",
    [[], ["tfidf"], ["tfidf", "a", "b"], ["tfidf_staged", ""], ["tabulate", "1"]],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_help_lists_jobs():
    assert "mesh_totals" in build_parser().format_help()


def test_passes_options_to_job_and_writes_result(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"1/freq_x.txt": "10\n20\n"})
    main(
        [
            "active_power",
            input_dir,
            "--threshold",
            "15",
            "--result",
            str(tmp_path / "rows"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rows")),
        [(1, "x", 2, 0, 15.0, 20.0, 1, 20.0)],
    )


def test_tfidf_writes_output_and_prints_result(spark, tmp_path, capsys):
    main(
        [
            "tfidf",
            write_files(tmp_path / "in", {"only": "word"}),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert read_output_lines(tmp_path / "out" / "TFIDF") == ["only@word\t0.0"]
    assert "doc_freq" in capsys.readouterr().out


def test_tabulate_accepts_custom_expression(spark, tmp_path):
    main(
        [
            "tabulate",
            "2",
            "--function",
            "3 * x",
            "--start",
            "0",
            "--end",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_output_lines(tmp_path / "fn-2.dat") == [
        "0.000000 0.000000 3.000000",
        "1.000000 3.000000 3.000000",
    ]


def test_study_functions_accepts_custom_expressions_and_grid_sizes(spark, tmp_path):
    main(
        [
            "study_functions",
            "12",
            "100",
            "--function",
            "cube",
            "x*x*x",
            "3*x*x",
            "--result",
            str(tmp_path / "rows"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rows")).select("ngrid", "max_error"),
        [(12, 81.0), (100, 1.0)],
    )
