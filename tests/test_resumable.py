"""Test that a run interrupted at any stage produces the same reports when resumed."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lexitally import TokenRules
from lexitally.jobs import resumable
from lexitally.jobs.output_folder import read_reports
from lexitally.jobs.resumable import ResumableReports
from tests.helpers import create_df, collect_sorted

EXPECTED = [
    ("", "1: sea, 3"),
    ("", "2: wind, 1"),
    ("a", "1: sea, 2"),
    ("b", "1: sea, 1"),
    ("b", "2: wind, 1"),
]


@pytest.fixture
def lines(spark):
    return create_df(
        spark, [("a", "sea sea"), ("b", "wind sea")], "file_name string, text string"
    )


@pytest.fixture
def unreadable(lines):
    """Return a DataFrame that raises an error when a job reads it.

    Without ``coalesce``, the optimizer would evaluate the literal rows during planning.
    """
    return lines.coalesce(1).withColumn(
        "text", F.raise_error("the text was read").cast("string")
    )


@pytest.mark.parametrize(
    "writer", ["write_counts", "write_document_reports", "write_corpus_report"]
)
def test_resume_rewrites_partial_output(
    spark, tmp_path, monkeypatch, lines, unreadable, writer
):
    output_dir = tmp_path / "out"
    original_writer = getattr(resumable, writer)

    def write_partial_and_interrupt(df, *args):
        original_writer(df.limit(1), *args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(resumable, writer, write_partial_and_interrupt)
        ResumableReports(spark, str(output_dir)).run(lines, TokenRules())
    assert not (output_dir / "corpus").exists()

    ResumableReports(spark, str(output_dir)).run(
        lines if writer == "write_counts" else unreadable, TokenRules()
    )

    assert (
        collect_sorted(read_reports(spark, str(output_dir)).select("doc", "line"))
        == EXPECTED
    )
    assert not (output_dir / "_work").exists()


def test_only_new_run_reads_input(spark, tmp_path, lines, unreadable):
    ResumableReports(spark, f"{tmp_path}/out").run(lines, TokenRules())
    ResumableReports(spark, f"{tmp_path}/out").run(unreadable, TokenRules())

    with pytest.raises(SparkRuntimeException, match="the text was read"):
        ResumableReports(spark, f"{tmp_path}/other").run(unreadable, TokenRules())


def test_rejects_unrecognized_output_dir_without_modifying_it(spark, tmp_path, lines):
    (tmp_path / "_work").mkdir()
    with pytest.raises(FileExistsError):
        ResumableReports(spark, str(tmp_path)).run(lines, TokenRules())
    assert (tmp_path / "_work").exists()


def test_rejects_restart_with_different_rules_or_input(spark, tmp_path, lines):
    lines.write.parquet(f"{tmp_path}/other_input")
    job = ResumableReports(spark, f"{tmp_path}/out")
    job.count(lines, TokenRules())

    with pytest.raises(ValueError, match="other rules"):
        job.run(lines, TokenRules(stop_words=["sea"]))
    with pytest.raises(ValueError, match="input files"):
        job.run(spark.read.parquet(f"{tmp_path}/other_input"), TokenRules())
    job.run(lines, TokenRules())
    with pytest.raises(ValueError, match="other rules"):
        job.run(lines, TokenRules(min_length=4))
