"""Test incremental counts with retries, crashes and late-arriving data."""

from datetime import date

import pytest

from lexitally import TokenRules
from lexitally.jobs.daily_counts import DailyCounts
from lexitally.jobs.file_counts import FileCounts
from lexitally.jobs.live_report import LiveCorpusReport
from lexitally.jobs.word_totals import WordTotals
from lexitally.sources import stored_table
from lexitally.sources.stored_table import Batch
from tests.faults import crash_before_commit
from tests.helpers import create_df, line, collect_sorted, update

RULES = TokenRules()


def test_merge_is_idempotent_on_retry(spark, tmp_path):
    old_df = create_df(spark, [("sea", 2**40), ("rain", 1)], "word string, cnt long")
    new_df = create_df(spark, [("sea", 1), ("wind", 2)], "word string, cnt long")
    WordTotals(spark, str(tmp_path)).merge(old_df, Batch("old"))
    with crash_before_commit(1):
        WordTotals(spark, str(tmp_path)).merge(new_df, Batch("new"))
    for _ in range(2):
        WordTotals(spark, str(tmp_path)).merge(new_df, Batch("new"))

    expected = [("rain", 1, 0, 1), ("sea", 2**40, 1, 2**40 + 1), ("wind", 0, 2, 2)]
    assert collect_sorted(WordTotals(spark, str(tmp_path)).read()) == expected


def test_late_data_updates_only_its_date_partition(spark, tmp_path):
    initial_df = create_df(
        spark, [line("sea", day=0), line("wind", day=1)], "corpus_lines"
    )
    late_df = create_df(
        spark,
        [line("sea rain", day=0.99, arrived=9), line("lost", day=None)],
        "corpus_lines",
    )
    counts = DailyCounts(spark, str(tmp_path), RULES)
    counts.load(initial_df, Batch("feed", 0))
    unaffected_files = counts.read([date(2025, 1, 5)]).inputFiles()

    with crash_before_commit(2):
        counts.load(late_df, Batch("feed", 1))
    for _ in range(2):
        counts = DailyCounts(spark, str(tmp_path), RULES)
        counts.load(late_df, Batch("feed", 1))

    actual = [
        (day.day, word, count) for day, word, count in collect_sorted(counts.read())
    ]
    assert actual == [(4, "rain", 1), (4, "sea", 2), (5, "wind", 1)]
    assert counts.read([date(2025, 1, 5)]).inputFiles() == unaffected_files
    assert collect_sorted(counts.quarantine.read().select("text", "reason")) == [
        ("lost", "undated")
    ]


def test_out_of_order_updates_resolve_by_version(spark, tmp_path):
    counts = FileCounts(spark, str(tmp_path), RULES)
    counts.load(
        create_df(
            spark,
            [line("sea", name) for name in ("kept", "replaced", "deleted")],
            "corpus_lines",
        )
    )
    initial_files = set(counts.read().inputFiles())
    newer_updates = [
        update(5, "replaced", "wind\r\nwind", day=2),
        update(4, "replaced", "loses the tie", day=2),
        update(6, "deleted", "ignored", day=2, kind="delete"),
        update(7, "added", "rain", day=2),
        update(8, "kept", "invalid", day=None),
        update(9, "kept", "invalid", day=3, kind="PUT"),
    ]
    stale_updates = [
        update(20, "replaced", "stale", day=1),
        update(21, "deleted", "stale", day=1),
    ]

    for updates in (newer_updates, stale_updates, newer_updates):
        counts.apply(create_df(spark, updates, "file_updates"))

    assert collect_sorted(counts.read()) == [
        ("added", "rain", 1),
        ("kept", "sea", 1),
        ("replaced", "wind", 2),
    ]
    assert initial_files < set(counts.read().inputFiles())
    reasons = collect_sorted(counts.quarantine.read().select("update_id", "reason"))
    assert reasons == [(8, "no change time"), (9, "unknown change kind")]


def test_compaction_preserves_tombstones_and_bucket_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS_PER_PARTITION", 1)
    lines_df = create_df(spark, [line("sea", "a"), line("fog", "b")], "corpus_lines")
    FileCounts(spark, str(tmp_path), RULES, buckets=1).load(lines_df)

    reopened = FileCounts(spark, str(tmp_path), RULES, buckets=50)
    for change in (
        update(1, "a", None, day=2, kind="delete"),
        update(2, "a", "stale", day=1),
    ):
        reopened.apply(create_df(spark, [change], "file_updates"))

    assert collect_sorted(reopened.read()) == [("b", "fog", 1)]
    assert len(reopened.read().inputFiles()) == 1


@pytest.mark.parametrize("commit", [2, 3])
def test_refresh_recovers_from_crash_between_table_commits(spark, tmp_path, commit):
    lines_df = create_df(
        spark, [line("sea sea wind", "a"), line("sea rain rain", "b")], "corpus_lines"
    )
    updates_df = create_df(
        spark,
        [update(1, "a", "fog fog fog", day=1), update(2, None, "bad", day=1)],
        "file_updates",
    )
    LiveCorpusReport(spark, str(tmp_path), RULES).load(lines_df)
    assert (
        tmp_path / "report.txt"
    ).read_text() == "1: sea, 3\n2: rain, 2\n3: wind, 1\n"

    with crash_before_commit(commit):
        LiveCorpusReport(spark, str(tmp_path), RULES).refresh(updates_df, Batch("feed"))
    rank_changes_df = LiveCorpusReport(spark, str(tmp_path), RULES).refresh(
        updates_df, Batch("feed")
    )

    assert collect_sorted(rank_changes_df) == [
        ("fog", None, 1, 0, 3),
        ("rain", 2, 2, 2, 2),
        ("sea", 1, 3, 3, 1),
        ("wind", 3, None, 1, 0),
    ]
    assert (tmp_path / "report.txt").read_text() == "1: fog, 3\n2: rain, 2\n3: sea, 1\n"
