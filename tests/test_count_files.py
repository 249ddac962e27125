"""Test reading and writing counts, and the downstream ranking jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from lexitally import TokenRules, read_counts, write_counts
from lexitally.jobs import counting, ranking
from lexitally.jobs.sequence_file_reports import run_reports_via_sequence_files
from tests.helpers import list_data_files, create_df, read_single_file, collect_sorted

SCHEMA = "file_name string, word string, cnt long"
COUNTS = [("a b.txt", "#c#d", 2**31 - 1), ("é.md", "\U0001f319", 1)]


@pytest.mark.parametrize("file_format", ["parquet", "sequencefile"])
def test_counts_round_trip(spark, tmp_path, file_format):
    write_counts(
        create_df(spark, COUNTS, SCHEMA), str(tmp_path / "counts"), file_format
    )

    assert (
        collect_sorted(
            read_counts(spark, str(tmp_path / "counts"), file_format, per_file=True)
        )
        == COUNTS
    )
    with pytest.raises(FileExistsError):
        write_counts(
            create_df(spark, COUNTS, SCHEMA), str(tmp_path / "counts"), file_format
        )


@pytest.mark.parametrize(
    ("row", "message"),
    [
        (("a.txt", "sea", 2**31), "does not fit 32 bits"),
        (("a#b.txt", "sea", 1), "cannot be packed"),
    ],
)
def test_sequence_file_write_rejects_count_overflow_and_invalid_file_names(
    spark, tmp_path, row, message
):
    counts_df = create_df(spark, [row], SCHEMA).repartition(2)
    with pytest.raises(SparkRuntimeException, match=message):
        write_counts(counts_df, str(tmp_path / "counts"), "sequencefile")


def test_save_file_counts_quarantines_file_names_containing_key_separator(
    spark, tmp_path
):
    lines_df = create_df(
        spark,
        [("a.txt", "sea sea"), ("b#c.txt", "sea")],
        "file_name string, text string",
    )
    output = tmp_path / "out"

    assert (
        counting.save_file_counts(lines_df, TokenRules(), str(output), "sequencefile")
        == 1
    )
    assert read_single_file(output / "set_aside") == "b#c.txt\n"
    for part_file in list_data_files(output / "counts"):
        assert part_file.read_bytes().startswith(
            b"SEQ\x06\x19org.apache.hadoop.io.Text org.apache.hadoop.io.IntWritable"
        )


def test_save_corpus_counts_reports_total_words(spark, tmp_path):
    lines_df = create_df(spark, [("sea a sea wind",)], "text string")
    output = tmp_path / "out"

    assert counting.save_corpus_counts(lines_df, TokenRules(), str(output)) == 3
    assert json.loads((output / "summary.json").read_text())["input_words"] == 3
    ranking.rank_corpus_counts(
        read_counts(spark, f"{output}/counts"), str(tmp_path / "ranked")
    )
    assert read_single_file(tmp_path / "ranked" / "corpus") == "1: sea, 2\n2: wind, 1\n"


def test_every_saved_row_is_ranked_or_quarantined(spark, tmp_path):
    # Synthetic invalid rows, each with its expected quarantine reason.
    invalid_rows = [
        (None, 1, "no key"),
        ("sea", 1, "no separator"),
        ("#a.txt", 1, "no word"),
        ("sea#", 1, "no file name"),
        ("sea#a.txt", None, "no count"),
        ("sea#a.txt", -5, "count not positive"),
        ("sea#abc", 1, "empty label"),
    ]
    valid_rows = [
        ("sea#a-b.txt", 2**31 - 1, 1),
        ("sea#ab.txt", 2**31 - 1, 2),
        ("x#y#ab.txt", 1, 1),
    ]
    saved_df = create_df(
        spark,
        valid_rows + [(key, count, 1) for key, count, _ in invalid_rows],
        "saved_file_counts",
    )
    output = tmp_path / "out"

    ranking.rank_file_counts(saved_df, str(output))

    assert read_single_file(output / "files") == "1: sea, 4294967294\n2: x#y, 1\n"
    assert set(
        collect_sorted(spark.read.parquet(f"{output}/quarantine").drop("run_id"))
    ) == set(invalid_rows)
    with pytest.raises(FileExistsError):
        ranking.rank_file_counts(saved_df, str(output))


def test_sequence_file_io_does_not_require_python_worker(spark, tmp_path, monkeypatch):
    counts_df = create_df(spark, COUNTS, SCHEMA)
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")

    write_counts(counts_df, str(tmp_path / "counts"), "sequencefile")

    assert (
        collect_sorted(
            read_counts(spark, str(tmp_path / "counts"), "sequencefile", per_file=True)
        )
        == COUNTS
    )


def test_sequence_file_job_writes_corpus_and_per_file_reports(spark, tmp_path):
    rows = [
        ("a-b.txt", "the c#d a"),
        ("ab.txt", "c#d 12"),
        ("x#y.txt", "sea"),
        ("abc", "the"),
    ]
    lines_df = create_df(spark, rows, "file_name string, text string")
    rules = TokenRules(stop_words=["the"])
    output = tmp_path / "out"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_entries = set(checkpoint_dir.iterdir())

    assert run_reports_via_sequence_files(lines_df, rules, str(output)) == 2

    assert read_single_file(output / "corpus") == "1: c#d, 2\n2: the, 2\n3: sea, 1\n"
    assert (
        read_single_file(output / "files" / "doc=ab")
        == "1: c#d, 2\n2: 12, 1\n3: a, 1\n"
    )
    assert sorted(read_single_file(output / "set_aside").split()) == ["abc", "x#y.txt"]
    assert set(checkpoint_dir.iterdir()) == original_entries
    with pytest.raises(FileExistsError):
        run_reports_via_sequence_files(lines_df, rules, str(output))


def test_single_scan_quarantines_invalid_file_names_even_without_tokens(
    spark, tmp_path
):
    rows = [
        ("a.txt", "LINE sea-"),
        ("a.txt", "LINE sea-"),
        ("blank.txt", ""),
        (None, "sea"),
        ("", "fog"),
    ]
    rows += [("null#.txt", None), ("abc", ""), ("-.txt", " -")]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines_df = create_df(spark, rows, "file_name string, text string")
    output = tmp_path / "out"

    assert (
        run_reports_via_sequence_files(
            lines_df.mapInArrow(count_rows, lines_df.schema),
            TokenRules(["-$"]),
            str(output),
        )
        == 4
    )

    assert sorted(read_single_file(output / "set_aside").splitlines()) == [
        "",
        "-.txt",
        "abc",
        "null#.txt",
    ]
    assert read_single_file(output / "corpus") == "1: sea, 3\n2: line, 2\n3: fog, 1\n"
    assert read_single_file(output / "files") == "1: line, 2\n2: sea, 2\n"
    assert rows_read.value == len(rows)
