"""Test that the phrase report's task count scales with corpus size."""

from lexitally.plans.contexts import phrase_report
from lexitally.session import get_shuffle_partitions
from tests.large_data import get_max_stage_tasks


def test_phrase_task_count_scales_with_corpus_size(spark, sample_dir):
    initial_partitions = get_shuffle_partitions(spark)

    assert get_max_stage_tasks(spark, phrase_report, sample_dir, parts=16) >= 16
    assert get_shuffle_partitions(spark) == initial_partitions
