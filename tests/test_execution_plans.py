"""Test the physical plan properties required for performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lexitally import (
    TokenRules,
    corpus_report,
    count_words,
    document_report,
    rank_words_by_document,
)
from lexitally.operators import catalog, phrases, reports, statistics, tokens
from lexitally.plans.contexts import keyword_in_context
from lexitally.plans.reports import speaker_reports
from lexitally.sources import tables
from lexitally.sources.tables import Tables
from lexitally.streaming.counts import earliest_uses

RULES = TokenRules(patterns=[r"\.", "[!?]+", "-$"], stop_words=["the"])


@pytest.fixture
def lines(spark, sample_dir):
    return Tables(spark, sample_dir).read("corpus_lines")


@pytest.fixture
def documents(spark, sample_dir):
    return Tables(spark, sample_dir).read("documents")


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def count_shuffles(plan):
    return len(re.findall(r"[+:]- Exchange ", plan))


def count_text_shuffles(plan):
    """Count the exchanges that shuffle text blocks, excluding reused exchanges."""
    return len(re.findall(r"[+:]- Exchange .*\n.*partial_collect_set", plan))


def test_corpus_report_uses_one_shuffle_and_no_global_sort(lines, final_plan):
    plan = final_plan(corpus_report(lines, RULES))

    assert count_shuffles(plan) == 1
    assert (
        "partial_count" in plan
        and "TakeOrderedAndProject" in plan
        and "Python" not in plan
    )
    assert "ReadSchema: struct<text:string>" in plan


def test_document_report_applies_window_group_limit_before_shuffle(lines, final_plan):
    plan = final_plan(document_report(lines, RULES))

    assert count_shuffles(plan) == 2
    assert re.search(r"WindowGroupLimit .*Partial", plan) and "Python" not in plan


def test_both_table_reports_share_one_scan(documents, final_plan):
    assert (
        final_plan(reports.text_table_reports(documents, RULES, "source")).count(
            "FileScan"
        )
        == 1
    )


def test_top_words_per_row_does_not_shuffle(documents, final_plan):
    assert (
        count_shuffles(
            final_plan(reports.top_words_per_row(documents, TokenRules(), "doc_id"))
        )
        == 0
    )


def test_all_phrase_levels_share_one_scan(lines, final_plan):
    assert (
        final_plan(phrases.top_phrases(phrases.count_phrases(lines, RULES))).count(
            "FileScan"
        )
        == 1
    )


def test_table_is_repartitioned_only_when_cores_would_be_idle(
    spark, sample_dir, monkeypatch
):
    def count_nonempty_partitions():
        return (
            Tables(spark, sample_dir)
            .documents()
            .select(F.spark_partition_id())
            .distinct()
            .count()
        )

    assert count_nonempty_partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "MIN_SPLIT_BYTES", 1)
    assert count_nonempty_partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "ROW_GROUP_BYTES", 2)
    assert count_nonempty_partitions() == 1


def test_downstream_filters_do_not_duplicate_regex_evaluation(lines, final_plan):
    sequences_df = tokens.word_sequences(lines, RULES).filter(F.col("folder") == "main")
    plan = final_plan(sequences_df.select(F.explode("words")))

    assert plan.count("regexp_replace(") == 2
    assert "EqualTo(folder,main)" in plan


@pytest.mark.parametrize("query", [keyword_in_context, speaker_reports])
def test_text_is_shuffled_once_without_broadcast_joins(
    spark, sample_dir, as_if_large, final_plan, query
):
    plan = final_plan(query(spark, sample_dir))

    assert count_text_shuffles(plan) == 1
    assert re.search(
        r"Join \[block.*\n(.*- (\*\(\d+\) )?(Sort|Filter|Project) .*\n)*.*- ObjectHashAggregate",
        plan,
    )


def test_full_rankings_shuffle_each_row_once(lines, as_if_large, final_plan):
    plan = final_plan(rank_words_by_document(count_words(lines, RULES, ["file_name"])))

    assert "BroadcastHashJoin [_span" in plan
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_frequency_list_is_ordered_without_second_sort(lines, as_if_large, final_plan):
    frequency_df = statistics.frequency_list(count_words(lines, RULES))

    assert "Exchange rangepartitioning" not in final_plan(frequency_df)
    assert [row.rank for row in frequency_df.collect()] == list(
        range(1, frequency_df.count() + 1)
    )


def test_sketch_input_tokens_are_not_shuffled(spark, sample_dir, lines, final_plan):
    labels_df = Tables(spark, sample_dir).read("file_labels")
    assert (
        count_shuffles(
            final_plan(catalog.words_by_label(lines, labels_df, RULES, ["author"]))
        )
        == 0
    )


def test_earliest_uses_does_not_sort_tokens(lines, final_plan):
    occurrences_df = tokens.extract_words(
        lines.withColumnRenamed("written_at", "first_written_at"), RULES
    )
    assert (
        "Sort"
        not in final_plan(earliest_uses(occurrences_df)).rpartition("Exchange")[2]
    )
