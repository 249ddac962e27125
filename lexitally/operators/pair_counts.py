"""Count co-occurring word pairs and their document frequencies in a single shuffle.

The co-occurrence matrix is partitioned into tiles by the hash of each word, which spreads a frequent
word over many tiles. Each task pre-aggregates its pairs by file and emits partial counts per tile as
arrays. Words and file names in these arrays are dictionary-encoded.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexitally.operators.nearby import find_cooccurring_pairs, rebatch_by_word_count

WORDS_AT_ONCE = 1_000_000

_KEYS = ("word_a", "word_b", "file")
_PART_SCHEMA = "tile int, cnt array<int>, " + ", ".join(
    f"{key} array<int>, {key}_names array<string>" for key in _KEYS
)


def count_pairs(
    sequences: DataFrame, window: int, min_count: int, min_tiles: int
) -> DataFrame:
    """Aggregate ``file_name, words`` into ``word_a < word_b, cnt, files``, using ``min_tiles`` or a few more tasks."""

    def aggregate_tile(parts: pa.Table) -> pa.Table:
        return _merge_tile_counts(min_count, parts)

    side = math.ceil(math.sqrt(min_tiles))
    parts = sequences.mapInArrow(
        partial(_compute_partial_tile_counts, window, side, WORDS_AT_ONCE), _PART_SCHEMA
    )
    by_tile = parts.repartitionById(side * side, "tile").groupBy("tile")
    return by_tile.applyInArrow(
        aggregate_tile, "word_a string, word_b string, cnt long, files long"
    )


def _compute_partial_tile_counts(
    window: int, side: int, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lines in rebatch_by_word_count(batches, size):
        tokens = lines["words"].flatten()
        vocab, files = tokens.unique().sort(), lines["file_name"].dictionary_encode(
            null_encoding="encode"
        )
        line_ids, a, b = find_cooccurring_pairs(
            lines["words"], pc.index_in(tokens, vocab).to_numpy(), window
        )
        pairs, pair_ids = np.unique(
            a.astype(np.int64) * len(vocab) + b, return_inverse=True
        )
        pair_file_keys, counts = np.unique(
            pair_ids * len(files.dictionary) + files.indices.to_numpy()[line_ids],
            return_counts=True,
        )
        pair_ids, file_ids = np.divmod(pair_file_keys, len(files.dictionary))
        a, b = np.divmod(pairs[pair_ids], len(vocab))

        buckets = np.array(
            [zlib.crc32(word) % side for word in vocab.cast(pa.binary()).to_pylist()],
            np.int32,
        )
        tile_ids = buckets[a] * side + buckets[b]
        sort_order = np.argsort(tile_ids, kind="stable")
        tile_sizes = np.bincount(tile_ids)
        for tile_id, end in zip(
            np.flatnonzero(tile_sizes),
            np.cumsum(tile_sizes[tile_sizes > 0]),
            strict=True,
        ):
            indices = sort_order[end - tile_sizes[tile_id] : end]
            arrays = {"cnt": pa.array(counts[indices], pa.int32())}
            for key, ids, dictionary in zip(
                _KEYS, (a, b, file_ids), (vocab, vocab, files.dictionary), strict=True
            ):
                encoded = pa.array(ids[indices]).dictionary_encode()
                arrays |= {
                    key: encoded.indices,
                    f"{key}_names": dictionary.take(encoded.dictionary),
                }
            row = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in arrays.items()
            }
            yield pa.record_batch({"tile": pa.array([tile_id], pa.int32())} | row)


def _merge_tile_counts(min_count: int, parts: pa.Table) -> pa.Table:
    def unify_dictionaries(key: str) -> pa.DictionaryArray:
        encoded_names = (
            pc.list_flatten(parts[f"{key}_names"]).combine_chunks().dictionary_encode()
        )
        dict_sizes = pc.list_value_length(parts[f"{key}_names"]).to_numpy()
        offsets = np.repeat(
            np.cumsum(dict_sizes) - dict_sizes,
            pc.list_value_length(parts[key]).to_numpy(),
        )
        return encoded_names.take(offsets + pc.list_flatten(parts[key]).to_numpy())

    a, b, files = map(unify_dictionaries, _KEYS)
    entries = pa.table(
        {
            "a": a.indices,
            "b": b.indices,
            "file": files.indices,
            "cnt": pc.list_flatten(parts["cnt"]),
        }
    )
    totals = entries.group_by(["a", "b"], use_threads=False).aggregate(
        [("cnt", "sum"), ("file", "count_distinct")]
    )
    frequent_pairs = totals.filter(pc.greater_equal(totals["cnt_sum"], min_count))
    word_cols = {
        "word_a": a.dictionary.take(frequent_pairs["a"]),
        "word_b": b.dictionary.take(frequent_pairs["b"]),
    }
    return pa.table(
        word_cols
        | {
            "cnt": frequent_pairs["cnt_sum"],
            "files": frequent_pairs["file_count_distinct"],
        }
    )
