"""Test that skew-resistant joins return the same rows as standard joins."""

import pytest
from pyspark.sql import functions as F

from lexitally.operators.joins import join_in_blocks, join_lookup
from tests.helpers import create_df, collect_sorted


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 600 + ["unmatched"] * 20 + [None] * 20 + ["cold"]
    return create_df(spark, list(enumerate(keys)), "number long, key string")


@pytest.fixture
def lookup(spark):
    return create_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
        "key string, value long",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(rows, lookup, as_if_large, how):
    assert collect_sorted(join_lookup(rows, lookup, ["key"], how)) == collect_sorted(
        rows.join(lookup, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(rows, lookup, as_if_large):
    joined_df = join_lookup(rows, lookup, ["key"]).select(
        "key", F.spark_partition_id().alias("task")
    )
    assert (
        len({partition_id for key, partition_id in joined_df.collect() if key == "hot"})
        > 1
    )


def test_block_join_matches_cross_join(spark):
    rows_df = spark.range(3).toDF("row")
    classes_df = spark.range(50).toDF("label")
    blocks_df = join_in_blocks(rows_df, classes_df, "label", block_size=8)

    assert collect_sorted(blocks_df.select("row", F.inline("block"))) == [
        (row, label) for row in range(3) for label in range(50)
    ]
    assert blocks_df.agg(F.max(F.size("block"))).first()[0] < 25
