"""Test the main report job and its CLI."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest

from lexitally import run_reports
from lexitally.cli import main
from lexitally.plans import reports
from tests import brute_force
from tests.helpers import read_single_file, collect_sorted


def expected_reports(data_dir, corpus_words, file_words):
    counts = defaultdict(Counter)
    for name, text in brute_force.read_raw_file_lines(data_dir):
        counts["corpus", ""].update(corpus_words(text))
        if label := name[:-4].replace("-", ""):
            counts["file", label].update(file_words(text))
    return sorted(
        (*key, *entry)
        for key, word_counts in counts.items()
        for entry in brute_force.report(word_counts)
    )


@pytest.fixture
def workspace(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "north-1.txt").write_text("The wind, the WIND. a 42\n")
    (tmp_path / "in" / "abc").write_text("rain\n")
    (tmp_path / "stop.txt").write_text("the\n")
    (tmp_path / "patterns.txt").write_text("\\.\n,\n")
    return tmp_path


def build_rule_file_args(workspace):
    return [
        "--stop-words",
        f"{workspace}/stop.txt",
        "--patterns",
        f"{workspace}/patterns.txt",
    ]


@pytest.mark.parametrize("data", ["odd_dir", "larger_sample_dir"])
def test_applies_scope_specific_filters_with_rule_lists(spark, request, data):
    data_dir = request.getfixturevalue(data)
    patterns = brute_force.read_patterns(data_dir)
    stop_words = brute_force.read_stop_words(data_dir)
    assert collect_sorted(reports.run_reports(spark, data_dir)) == expected_reports(
        data_dir,
        corpus_words=lambda text: brute_force.words(text, patterns),
        file_words=lambda text: brute_force.words(
            text, patterns, stop_words, shaped=False
        ),
    )


def test_preserves_punctuation_without_rule_lists(spark, odd_dir):
    expected = expected_reports(odd_dir, brute_force.words, brute_force.words)
    assert collect_sorted(reports.run_reports_no_lists(spark, odd_dir)) == expected


def test_reports_command_writes_only_expected_outputs(spark, workspace, capsys):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_entries = set(checkpoint_dir.iterdir())

    assert (
        main(
            [
                "reports",
                f"{workspace}/in",
                f"{workspace}/out",
                *build_rule_file_args(workspace),
            ]
        )
        == 0
    )

    output_dir = workspace / "out"
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "corpus",
        "files",
        "set_aside",
        "summary.json",
    ]
    assert (
        read_single_file(output_dir / "corpus") == "1: the, 2\n2: wind, 2\n3: rain, 1\n"
    )
    assert (
        read_single_file(output_dir / "files" / "doc=north1")
        == "1: wind, 2\n2: 42, 1\n3: a, 1\n"
    )
    assert read_single_file(output_dir / "set_aside") == "abc\n"
    assert capsys.readouterr().out == "input_words=5 files_set_aside=1\n"
    assert set(checkpoint_dir.iterdir()) == initial_entries


def test_invalid_arguments_fail_before_writing_output(spark, workspace):
    input_dir = f"{workspace}/in"
    output_dir = f"{workspace}/out"
    stop_words_path = f"{workspace}/stop.txt"
    (workspace / "broken.txt").write_text("[\n")

    with pytest.raises(ValueError, match="both"):
        run_reports(spark, input_dir, output_dir, stop_words=stop_words_path)
    with pytest.raises(FileNotFoundError):
        run_reports(
            spark,
            input_dir,
            output_dir,
            stop_words=stop_words_path,
            patterns=f"{workspace}/missing.txt",
        )
    with pytest.raises(ValueError, match="does not compile"):
        run_reports(
            spark,
            input_dir,
            output_dir,
            stop_words=stop_words_path,
            patterns=f"{workspace}/broken.txt",
        )
    with pytest.raises(FileExistsError):
        run_reports(spark, input_dir, input_dir)
    assert not (workspace / "out").exists()


def test_cli_exit_codes(workspace):
    assert main(["reports", f"{workspace}/in", f"{workspace}/in"]) == 1
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "reports",
                f"{workspace}/in",
                f"{workspace}/out",
                "--patterns",
                f"{workspace}/patterns.txt",
            ]
        )


def test_watch_command_processes_existing_files(workspace):
    assert (
        main(
            [
                "watch",
                f"{workspace}/in",
                f"{workspace}/out",
                *build_rule_file_args(workspace),
            ]
        )
        == 0
    )
    assert (workspace / "out" / "report.txt").read_text() == "1: wind, 2\n2: rain, 1\n"


def test_query_command_saves_report_and_result_rows(
    spark, workspace, sample_dir, capsys
):
    options = ["--output", f"{workspace}/report", "--save", f"{workspace}/rows"]
    assert main(["query", "corpus_report", sample_dir, *options]) == main(["list"]) == 0

    expected = brute_force.report(brute_force.word_counts(sample_dir))
    assert collect_sorted(spark.read.parquet(f"{workspace}/rows")) == expected
    assert read_single_file(workspace / "report").splitlines() == [
        line for *_, line in expected
    ]
    assert "corpus_report " in capsys.readouterr().out


def test_empty_unlabelled_files_are_reported_as_set_aside(spark, workspace):
    (workspace / "in" / "old").mkdir()
    for name in ("a.md", "-- é%+", "-ok.txt", "_x", "old/b.md"):
        (workspace / "in" / name).touch()

    assert (
        run_reports(spark, f"{workspace}/in", f"{workspace}/out").files_set_aside == 3
    )
    assert sorted(read_single_file(workspace / "out" / "set_aside").splitlines()) == [
        "-- é%+",
        "a.md",
        "abc",
    ]
