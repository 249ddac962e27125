"""Test that author attribution scales its task count with corpus size to keep tasks small."""

from lexitally.plans.models import attribute_authors
from lexitally.session import get_shuffle_partitions
from tests.large_data import get_max_stage_tasks


def test_token_counting_parallelism_scales_with_corpus_size(spark, sample_dir):
    original_partitions = get_shuffle_partitions(spark)

    assert get_max_stage_tasks(spark, attribute_authors, sample_dir, parts=16) >= 16
    assert get_shuffle_partitions(spark) == original_partitions
