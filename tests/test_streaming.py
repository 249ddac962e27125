"""Tests that streaming jobs recover from a mid-batch crash without data loss or duplicates."""

from collections import Counter
from datetime import date

import pytest

from lexitally import TokenRules
from lexitally.plans import streams
from lexitally.sources import stored_table
from lexitally.sources.tables import SCHEMAS
from lexitally.streaming.counts import (
    CorpusReportStream,
    NewWordStream,
    TokenTotalStream,
    WordCountStream,
)
from lexitally.streaming.daily import DailyTopWordStream, WordBurstStream
from lexitally.streaming.documents import DocumentReportStream
from lexitally.streaming.replay import split_by_time
from tests import brute_force
from tests.faults import crash_before_commit
from tests.helpers import create_df, line, collect_sorted, update
from tests.made_up_tables import START_TIME

DAY = date(2025, 1, 4)


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Return a runner that feeds a job two batches, crashes it during the second and restarts it."""

    def run(
        job_class, first_batch, second_batch, commit, table="corpus_lines", **options
    ):
        def run_job():
            job = job_class(spark, f"{tmp_path}/job", TokenRules(), **options)
            job.catch_up(
                spark.readStream.schema(SCHEMAS[table]).parquet(f"{tmp_path}/inbox")
            )
            return job

        create_df(spark, first_batch, table).write.parquet(f"{tmp_path}/inbox")
        rows_before_crash = collect_sorted(run_job().read())
        create_df(spark, second_batch, table).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        with crash_before_commit(commit):
            run_job()
        return rows_before_crash, run_job()

    return run


def test_word_counts_recover_after_crash(run_with_crash, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 1)
    rows_before_crash, job = run_with_crash(
        WordCountStream, [line("sea sea wind")], [line("sea rain")], commit=1
    )

    assert rows_before_crash == [("sea", 2), ("wind", 1)]
    assert collect_sorted(job.read()) == [("rain", 1), ("sea", 3), ("wind", 1)]


def test_word_can_enter_top_k_in_later_batch(run_with_crash, tmp_path):
    run_with_crash(
        CorpusReportStream,
        [line("sea sea sea fog fog wind")],
        [line("wind wind wind")],
        commit=1,
        k=2,
    )
    assert (tmp_path / "job" / "report.txt").read_text() == "1: wind, 4\n2: sea, 3\n"


@pytest.mark.parametrize("commit", [1, 2])
def test_deduplicates_lines_across_batches(run_with_crash, commit):
    valid_line = line("sea wind")
    null_line = line(None, offset=9)
    first_batch = [valid_line, line("later", offset=99, day=60)]
    second_batch = [valid_line, null_line, null_line]
    _, job = run_with_crash(TokenTotalStream, first_batch, second_batch, commit)

    assert collect_sorted(job.read()) == [
        ("main", DAY, 2, 2),
        ("main", date(2025, 3, 5), 1, 1),
    ]


def test_out_of_order_line_updates_first_occurrence(run_with_crash):
    second_batch = [
        line("sea", "z", day=0),
        line("sea", "y", day=0),
        line("undated", day=None),
    ]
    _, job = run_with_crash(
        NewWordStream, [line("sea", "a", day=5)], second_batch, commit=1
    )

    assert collect_sorted(job.read()) == [("sea", START_TIME, "y")]


def test_daily_top_words_quarantine_only_late_and_undated_lines(run_with_crash):
    first_batch = [line("sea"), line("misdated", day=400, arrived=0)]
    second_batch = [
        line("wind wind", arrived=1),
        line("tardy", arrived=1.001),
        line("lost", day=None),
    ]
    _, job = run_with_crash(DailyTopWordStream, first_batch, second_batch, commit=3)

    assert collect_sorted(job.read()) == [
        (DAY, 1, "wind", 2),
        (DAY, 2, "sea", 1),
        (date(2026, 2, 8), 1, "misdated", 1),
    ]
    assert collect_sorted(job.counts.quarantine.read().select("text", "reason")) == [
        ("lost", "undated"),
        ("tardy", "late"),
    ]


def test_late_lines_add_and_retract_bursts_up_to_a_week_later(run_with_crash):
    first_batch = [line("calm " * 100, day=1), line("storm gale " * 10, day=7)]
    rows_before_crash, job = run_with_crash(
        WordBurstStream, first_batch, [line("storm " * 50, day=0, arrived=9)], commit=3
    )

    assert [word for _, word, *_ in rows_before_crash] == ["gale", "storm"]
    assert collect_sorted(job.read()) == [
        (date(2025, 1, 5), "calm", 100, 100, 0, 50),
        (date(2025, 1, 11), "gale", 10, 20, 0, 150),
    ]


def test_stale_update_does_not_overwrite_newer_state(run_with_crash):
    first_batch = [
        update(1, "a", "sea wind wind", day=5),
        update(2, "b", None, day=5, kind="delete"),
    ]
    second_batch = [
        update(3, "a", "stale", 1),
        update(4, "b", "stale", 1),
        update(5, "c", "fog", 1),
        update(6, None, "x", 1),
    ]
    _, job = run_with_crash(
        DocumentReportStream, first_batch, second_batch, commit=2, table="file_updates"
    )

    assert collect_sorted(job.read()) == [
        ("a", 1, "wind", 2),
        ("a", 2, "sea", 1),
        ("c", 1, "fog", 1),
    ]
    assert collect_sorted(job.lists.quarantine.read().select("update_id")) == [(6,)]


def test_streaming_report_includes_all_files_in_directory(spark, odd_dir):
    rule_lists = brute_force.read_patterns(odd_dir), brute_force.read_stop_words(
        odd_dir
    )
    counts = Counter(
        word
        for _, text in brute_force.read_raw_file_lines(odd_dir)
        for word in brute_force.words(text, *rule_lists)
    )
    assert collect_sorted(
        streams.stream_corpus_report(spark, odd_dir)
    ) == brute_force.report(counts)


def test_split_by_time_covers_all_rows_in_order(spark):
    lines = create_df(
        spark, [line("sea", offset=i, day=i // 2) for i in range(30)], "corpus_lines"
    )
    batches = [
        collect_sorted(batch_df.select("byte_offset"))
        for batch_df in split_by_time(lines, "arrived_at")
    ]

    assert len(batches) == 3 and all(batches)
    assert [offset for batch in batches for (offset,) in batch] == list(range(30))


def test_batch_rewrites_only_affected_day_partitions(spark, tmp_path):
    job = DailyTopWordStream(spark, str(tmp_path), TokenRules())
    job.store(
        create_df(spark, [line("sea"), line("wind", day=1)], "corpus_lines"),
        stored_table.Batch("feed", 0),
    )
    files_before = set(job.read().inputFiles())
    job.store(
        create_df(spark, [line("fog", day=1)], "corpus_lines"),
        stored_table.Batch("feed", 1),
    )

    assert [
        path.split("/")[-2] for path in files_before & set(job.read().inputFiles())
    ] == [f"day={DAY}"]
