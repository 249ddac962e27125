"""Tests for the output files written for reports, word lists and indexes."""

from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from lexitally import (
    TokenRules,
    format_report,
    write_corpus_report,
    write_document_reports,
)
from lexitally.operators.indexes import build_line_postings, merge_postings
from lexitally.plans import counts, indexes, list_tuning
from lexitally.session import get_shuffle_partitions
from lexitally.sources.index_files import read_index, write_index
from lexitally.sources.lists import load_stop_words
from lexitally.sources.report_files import (
    read_corpus_report,
    read_document_reports,
    replace_report_file,
)
from tests import brute_force
from tests.helpers import (
    list_data_files,
    create_df,
    line,
    read_single_file,
    collect_sorted,
)

REPORT_ENTRIES = [
    (rank, word, 50 - rank)
    for rank, word in enumerate(["you,", "a\u2028b", "1:", *"cdefghijk"], 1)
]
REPORT_TEXT = "".join(
    f"{rank}: {word}, {count}\n" for rank, word, count in REPORT_ENTRIES
)


@pytest.fixture
def report(spark):
    return format_report(
        create_df(
            spark, REPORT_ENTRIES[::-1], "rank long, word string, cnt long"
        ).repartition(3)
    )


def test_corpus_report_is_single_file_sorted_by_rank(spark, tmp_path, report):
    write_corpus_report(report, str(tmp_path / "out"))

    assert read_single_file(tmp_path / "out") == REPORT_TEXT
    assert collect_sorted(
        read_corpus_report(spark, str(tmp_path / "out"))
    ) == collect_sorted(report)


def test_document_reports_are_partitioned_by_escaped_file_name(spark, tmp_path):
    file_names = ["007", "a+b %20.txt", "x#y/z:.txt", "_hidden", "É=1"]
    rows = [(name, *entry) for entry in REPORT_ENTRIES[::-1] for name in file_names]
    reports = format_report(
        create_df(spark, rows, "file_name string, rank long, word string, cnt long")
    )

    write_document_reports(reports, str(tmp_path / "out"))

    partition_contents = [
        (unquote(path.parent.name), path.read_text())
        for path in list_data_files(tmp_path / "out")
    ]
    assert sorted(partition_contents) == sorted(
        (f"file_name={name}", REPORT_TEXT) for name in file_names
    )
    assert collect_sorted(
        read_document_reports(spark, str(tmp_path / "out"))
    ) == collect_sorted(reports)


def test_small_report_files_are_coalesced_on_read(spark, tmp_path):
    rows = [(f"{i}.txt", 1, "sea", 2) for i in range(200)]
    reports = format_report(
        create_df(spark, rows, "file_name string, rank long, word string, cnt long")
    )
    write_document_reports(reports, str(tmp_path / "out"))

    loaded_reports = read_document_reports(spark, str(tmp_path / "out"))

    assert loaded_reports.rdd.getNumPartitions() == get_shuffle_partitions(spark)
    assert collect_sorted(loaded_reports) == collect_sorted(reports)


@pytest.mark.parametrize("write", [write_corpus_report, write_document_reports])
def test_existing_output_directory_raises(tmp_path, report, write):
    with pytest.raises(FileExistsError):
        write(report, str(tmp_path))


def test_replace_report_file_leaves_only_new_file(tmp_path, report):
    replace_report_file(report.filter("rank = 1"), str(tmp_path / "report.txt"))
    replace_report_file(report, str(tmp_path / "report.txt"))

    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("report.txt", REPORT_TEXT)
    ]


def test_frequency_list_is_sorted_by_rank_across_part_files(
    spark, tmp_path, odd_dir, as_if_large
):
    counts.sort_by_frequency(spark, odd_dir, str(tmp_path / "out"))

    part_files = list_data_files(tmp_path / "out")
    ranks = [
        rank
        for part_file in part_files
        for rank in pq.read_table(part_file)["rank"].to_pylist()
    ]
    assert len(part_files) > 1
    assert ranks == list(range(1, len(brute_force.word_counts(odd_dir)) + 1))


def test_extended_stop_list_contains_existing_words_and_candidates(
    spark, tmp_path, sample_dir
):
    candidates = {
        row.word
        for row in list_tuning.stop_word_candidates(
            spark, sample_dir, f"{tmp_path}/out"
        ).collect()
    }

    saved_words = {
        row.word for row in load_stop_words(spark, f"{tmp_path}/out").collect()
    }
    assert saved_words == candidates | brute_force.read_stop_words(sample_dir) - {None}


def test_saved_term_document_matrix_decodes_to_word_counts(spark, tmp_path, odd_dir):
    vectors = indexes.term_document_matrix(spark, odd_dir, f"{tmp_path}/out")

    id_to_word = {
        row.word_id: row.word
        for row in spark.read.parquet(f"{tmp_path}/out/vocabulary").collect()
    }
    decoded = {
        name: dict(zip(map(id_to_word.get, ids), cnts, strict=True))
        for name, ids, cnts in vectors.collect()
        if ids
    }
    assert decoded == brute_force.counts_by(odd_dir, "file_name")


def test_index_lookup_reads_only_matching_bucket(spark, tmp_path):
    filler = " ".join(f"word{i}" for i in range(50))
    lines = [
        line("sea sea", offset=2**40),
        line(f"sea {filler}", offset=5),
        line(f"sea {filler}", offset=5),
    ]
    write_index(
        build_line_postings(create_df(spark, lines, "corpus_lines"), TokenRules()),
        f"{tmp_path}/index",
        buckets=4,
    )
    for part_file in list_data_files(tmp_path / "index"):
        if "sea" not in pq.read_table(part_file)["word"].to_pylist():
            # Corrupt this file so the lookup fails if it reads it.
            part_file.write_bytes(b"not parquet")

    postings = merge_postings(read_index(spark, f"{tmp_path}/index", ["sea"]))

    assert collect_sorted(postings) == [("sea", "a.txt", "main", 3, [5, 2**40])]
