"""Test that the inverted index's task count scales with corpus size."""

from lexitally.plans.indexes import inverted_index
from lexitally.session import get_shuffle_partitions
from tests.large_data import get_max_stage_tasks


def test_index_task_count_scales_with_corpus_size(spark, sample_dir):
    initial_partitions = get_shuffle_partitions(spark)

    assert get_max_stage_tasks(spark, inverted_index, sample_dir, parts=16) >= 16
    assert get_shuffle_partitions(spark) == initial_partitions
