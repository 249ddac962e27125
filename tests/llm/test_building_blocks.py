"""Tests for helpers shared across operators."""

import pickle
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from lexitally.llm import hash_arrays
from lexitally.llm.arrays import hash_words, mix_hash, iter_row_slices
from lexitally.llm.blocks import BLOCK_SCHEMA, Sharding, reduce_shards
from lexitally.llm.components import connected_components
from lexitally.llm.examples import get_consistent_labels, sample_texts
from lexitally.llm.expressions import prefix_scan
from lexitally.llm.hash_arrays import ShardedHashMap, assign_shards, write_shard
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import split_lowercase_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé \t\x0b\x00\xa0", max_size=60), min_size=1, max_size=6
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashes, word_counts = hash_words(pa.array(["unrelated", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_lowercase_words(text)]

    assert list(word_counts) == [len(split_lowercase_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["abc", None, "x" * 25, "", "defg", "hijk", "l"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_row_slices(texts, 10)
    ] == [(0, 3), (3, 5), (5, 7)]


@pytest.mark.parametrize("fan_out", [3, 1024])
def test_routes_each_record_to_its_shard(spark, fan_out):
    records = np.stack(
        [
            np.arange(3000),
            mix_hash(np.arange(3000)).view(np.int64),
            np.zeros(3000, dtype=np.int64),
        ]
    )
    sharding = Sharding(20, lambda batch: batch[0] % 20, fan_out)
    blocks = [
        tuple(block.values())
        for batch in np.array_split(records, 7, axis=1)
        for block in sharding.deal(batch)
    ]

    def shard_to_table(shard, shard_records):
        return pa.table(
            [np.full(shard_records.shape[1], shard), *shard_records],
            names=["shard", "a", "b", "c"],
        )

    result_df = reduce_shards(
        create_df(spark, blocks, BLOCK_SCHEMA),
        sharding,
        shard_to_table,
        "shard long, a long, b long, c long",
    )
    assert collect_sorted(result_df) == sorted(
        (record[0] % 20, *record) for record in records.T.tolist()
    )


@pytest.mark.parametrize("is_remote", [False, True])
def test_hash_map_returns_stored_values_and_zeros_for_missing_keys(
    spark, tmp_path, monkeypatch, is_remote
):
    if is_remote:
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            hash_arrays, "_resolve", lambda path: (remote_fs, path.lstrip("/"))
        )
    keys = np.arange(50_000)
    hashes = mix_hash(keys)
    records = np.stack([keys % 7 + 1, keys << 20])
    shard_masks = [assign_shards(hashes, 3) == shard for shard in range(3)]
    paths = {
        shard: write_shard(f"{tmp_path}/a b", hashes[mask], records[:, mask])
        for shard, mask in enumerate(shard_masks)
    }
    hash_map = ShardedHashMap(3, 2, paths)

    assert np.array_equal(hash_map.look_up(hashes), records)
    assert not hash_map.look_up(mix_hash(keys + len(keys))).any()
    assert len(pickle.dumps(hash_map)) < 1000


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
        (199, 100),
    ]

    assert collect_sorted(
        connected_components(create_df(spark, edges, "a long, b long"))
    ) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 200)),
    ]


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(19)]
    sums_df = create_df(
        spark, [(values,) for values in arrays], "values array<int>"
    ).select(prefix_scan(F.col("values")))
    assert collect_sorted(sums_df) == [(list(accumulate(values)),) for values in arrays]


def test_sample_is_bounded_labelled_and_independent_of_partitioning(spark):
    texts_df = create_df(
        spark,
        [(doc_id, "text") for doc_id in range(500)] * 2 + [(None, "text")],
        "id long, text string",
    )
    label_rows = [(doc_id, 1) for doc_id in range(0, 900, 2)] + [
        (0, 0),
        (1, None),
        (2, 1),
        (None, 1),
    ]
    labels_df = get_consistent_labels(
        create_df(spark, label_rows, "doc_id long, good int"), "doc_id", "good"
    )

    sample = collect_sorted(sample_texts(texts_df, 20, labels_df))

    assert collect_sorted(labels_df) == [(doc_id, 1) for doc_id in range(2, 900, 2)]
    assert len(set(sample)) == 20 and all(doc_id % 2 == 0 for doc_id, *_ in sample)
    assert (
        collect_sorted(sample_texts(texts_df.repartition(5), 20, labels_df)) == sample
    )
