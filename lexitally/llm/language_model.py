"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity filtering.

Text is tokenised on ASCII whitespace, with A to Z lowercased and one end token appended per text.
No n-grams are pruned. Training counts the words, then the highest-order n-grams, and derives each
lower order from the one above. All shuffles are keyed by the full n-gram and pre-aggregated
map-side, so a frequent word or phrase produces one record per task. The model is stored in the
shared folder as sorted hash arrays, which are memory-mapped so that scoring needs no shuffle.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.arrays import (
    hash_words,
    mix_hash,
    sizes_to_offsets,
    parent_indices,
    find_runs,
    iter_row_slices,
)
from lexitally.llm.blocks import BLOCK_SCHEMA, Sharding, apply_per_shard, reduce_shards
from lexitally.llm.frames import apply_model, write_table
from lexitally.llm.hash_arrays import ShardedHashMap, assign_shards, write_shard
from lexitally.sources import filesystem
from lexitally.sources.scratch import new_scratch_path

# Each text slice queries every shard, so lookups use larger slices than usual to amortise the cost.
_LOOKUP_SLICE_BYTES = 4 * 2**20

_END_HASH = 0
# Id 0 is reserved for out-of-vocabulary words, and id 1 for start-of-text padding.
_START_ID, _FIRST_WORD_ID = 1, 2

# Each n-gram record stores a count. For lower orders, this is the continuation count (the number of
# distinct preceding words), followed by four statistics for the n-gram as a context: the total count
# of the n-grams that extend it, and how many of those have count 1, count 2, and count 3 or more.
_CONTEXT_FIELDS = 4

# Number of sequential shuffle passes. Each frees its shuffle files before the next, reducing peak disk usage.
_WAVES = 3

_ORDER_SCHEMA = (
    f"{BLOCK_SCHEMA}, path string, count_sum long, count_of_counts array<long>"
)
_ORDER_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.binary(),
        "path": pa.string(),
        "count_sum": pa.int64(),
        "count_of_counts": pa.list_(pa.int64()),
    }
)
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


@dataclass(frozen=True)
class NgramTable:
    """N-gram counts for one order. ``count_of_counts`` holds the number of n-grams with count 1, 2, 3, 4 and 5+."""

    arrays: ShardedHashMap
    count_sum: int
    count_of_counts: Sequence[int]

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts 0, 1, 2 and 3+, or 0, 0.5, 1 and 1.5 if the data is too sparse."""
        n = self.count_of_counts
        if all(n[:4]):
            scale = n[0] / (n[0] + 2 * n[1])
            estimates = [
                count - (count + 1) * scale * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array([0.0, 0.5, 1.0, 1.5])


@dataclass(frozen=True)
class KneserNeyModel:
    """File paths and summary counts of a trained model. ``vocabulary`` maps each word to its id and count."""

    train_tokens: int
    vocabulary_size: int
    vocabulary: ShardedHashMap
    tables: Sequence[NgramTable]

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Score a batch of texts, returning the fields documented in ``score_perplexity``."""
        hashes, sizes = _token_hashes(texts)
        ids, counts = self.vocabulary.look_up(hashes)
        padded, positions = _pad(ids, sizes, len(self.tables))
        starts = sizes_to_offsets(sizes)[:-1]
        n_known = np.add.reduceat((counts > 0).astype(np.int64), starts)
        base_score = np.add.reduceat(
            np.log10((counts + 1) / (self.train_tokens + self.vocabulary_size + 1)),
            starts,
        )
        score = np.add.reduceat(
            np.log10(self._probabilities(padded)[positions]), starts
        )
        return pa.StructArray.from_arrays(
            [sizes, n_known, base_score, score, 10 ** (-score / sizes)],
            list(_SCORE_FIELDS),
        )

    def _probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability, interpolating from the uniform distribution to the top order."""
        probability = np.full(len(ids), 1 / (self.vocabulary_size + 1))
        n1, n2, *n3_plus = self.tables[0].count_of_counts
        total, count_of_counts = np.array([self.tables[0].count_sum]), np.array(
            [[n1], [n2], [sum(n3_plus)]]
        )
        hashes = np.zeros(len(ids), dtype=np.uint64)
        for table in self.tables:
            # A token's context is the lower-order n-gram ending at the previous position.
            discounts = table.discounts()
            total = np.roll(total, 1)
            backoff_mass = np.roll(
                sum(d * n for d, n in zip(discounts[1:], count_of_counts)), 1
            )
            hashes = mix_hash(np.roll(hashes, 1) + ids.view(np.uint64))
            count, *context_stats = table.arrays.look_up(hashes)
            smoothed_count = (
                count - discounts[np.minimum(count, 3)] + backoff_mass * probability
            )
            np.divide(smoothed_count, total, out=probability, where=total > 0)
            if context_stats:
                total, *count_of_counts = context_stats
        return probability


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    *,
    text_col: str = "text",
    folder: str | None = None,
    shard_tokens: int = 2**20,
) -> KneserNeyModel:
    """Count all n-grams in ``docs`` and write the model to ``folder``, which must not exist.

    ``folder`` defaults to a new folder under ``spark.checkpoint.dir``. One shard is created per
    ``shard_tokens`` tokens, and a task needs about 200 bytes per token in its shard. Null texts are
    treated as empty (a single end token), and duplicate rows are counted each time. A model trained
    on empty input contains only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, got {order}")
    spark = docs.sparkSession
    folder = filesystem.qualify_path(
        spark, folder or new_scratch_path(spark, "language-model")
    )
    filesystem.require_path_absent(spark, folder)
    texts = docs.select(F.col(text_col).alias("text"))

    partial_counts = texts.mapInArrow(_count_tokens, "hash long, cnt long")
    word_counts = write_table(
        partial_counts.groupBy("hash").agg(F.sum("cnt").alias("cnt"))
    )
    vocabulary_size, num_tokens = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("cnt"), F.lit(0))
    ).first()
    vocabulary = _write_vocabulary(
        word_counts, vocabulary_size // shard_tokens + 1, f"{folder}/words"
    )

    num_shards = max(math.ceil(num_tokens / shard_tokens), 1)
    blocks = _count_top_order_ngrams(texts, vocabulary, order, num_shards)
    tables = []
    for length in range(order, 0, -1):
        table, blocks = _write_order(
            blocks, length, length == order, num_shards, f"{folder}/order-{length}"
        )
        tables.insert(0, table)

    model = KneserNeyModel(num_tokens, vocabulary_size, vocabulary, tables)
    filesystem.write_text(
        spark, f"{folder}/model.json", json.dumps(model, default=_public_fields)
    )
    return model


def load_language_model(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load the model that ``train_language_model`` wrote to ``folder``."""

    def parse_hash_map(spec: dict) -> ShardedHashMap:
        paths = {int(shard): path for shard, path in spec["paths"].items()}
        return ShardedHashMap(spec["shards"], spec["fields"], paths)

    metadata = json.loads(filesystem.read_text(spark, f"{folder}/model.json"))
    tables = [
        NgramTable(**table | {"arrays": parse_hash_map(table["arrays"])})
        for table in metadata["tables"]
    ]
    return KneserNeyModel(
        **metadata
        | {"vocabulary": parse_hash_map(metadata["vocabulary"]), "tables": tables}
    )


def score_perplexity(
    docs: DataFrame, model: KneserNeyModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text) and per-token ``perplexity`` columns.

    Also add ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the log10 probability
    under an add-one unigram baseline). A null or empty text is scored as a single end token. Every row is
    scored regardless of text length. Existing columns with these names are overwritten; others pass through.
    """
    result_type = ", ".join(map(" ".join, _SCORE_FIELDS.items()))
    scores = apply_model(
        model,
        KneserNeyModel.score,
        result_type,
        text_col,
        slice_bytes=_LOOKUP_SLICE_BYTES,
    )
    return docs.withColumns({name: scores[name] for name in _SCORE_FIELDS})


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, sizes = hash_words(texts)
    return np.insert(hashes, np.cumsum(sizes), _END_HASH), sizes + 1


def _pad(
    ids: np.ndarray, sizes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with ``order - 1`` start tokens. Return the padded ids and the non-padding positions."""
    positions = np.arange(len(ids)) + (order - 1) * (parent_indices(sizes) + 1)
    padded = np.full(positions[-1] + 1, _START_ID, dtype=np.int64)
    padded[positions] = ids
    return padded, positions


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(
            [
                _token_hashes(batch["text"][row_slice])[0]
                for row_slice in iter_row_slices(batch["text"])
            ]
        )
        hashes.sort()
        starts, counts = find_runs(hashes)
        yield pa.record_batch({"hash": hashes[starts].view(np.int64), "cnt": counts})


def _write_vocabulary(
    word_counts: DataFrame, num_shards: int, folder: str
) -> ShardedHashMap:
    """Assign word ids and write the vocabulary. Frequent words get small ids to reduce n-gram shuffle size."""

    def write_vocabulary_shard(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        ranked = group.sort_by([("cnt", "descending"), ("hash", "ascending")])
        ids = _FIRST_WORD_ID + np.arange(len(ranked)) * num_shards + shard
        records = np.stack([ids, ranked["cnt"].to_numpy()])
        path = write_shard(
            folder, ranked["hash"].to_numpy().view(np.uint64), records, stored_bits=64
        )
        return pa.table({"shard": [shard], "path": [path]})

    sharded = word_counts.withColumn(
        "shard", F.shiftrightunsigned("hash", 24) % num_shards
    )
    return ShardedHashMap(
        num_shards,
        2,
        dict(
            apply_per_shard(
                sharded, num_shards, write_vocabulary_shard, "shard long, path string"
            ).collect()
        ),
    )


def _count_top_order_ngrams(
    texts: DataFrame, vocabulary: ShardedHashMap, order: int, num_shards: int
) -> DataFrame:
    """Return blocks of partial counts for the highest-order n-grams."""
    sharding = _build_ngram_sharding(order, num_shards)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], _LOOKUP_SLICE_BYTES):
                hashes, sizes = _token_hashes(batch["text"][row_slice])
                padded, positions = _pad(vocabulary.look_up(hashes)[0], sizes, order)
                ngrams = np.stack(
                    [
                        *(padded[positions - lag] for lag in reversed(range(order))),
                        np.ones_like(positions),
                    ]
                )
                yield pa.RecordBatch.from_pylist(
                    sharding.deal(_sum_by_ngram(ngrams, order))
                )

    return texts.mapInArrow(count_ngrams, BLOCK_SCHEMA)


def _write_order(
    blocks: DataFrame, length: int, is_top_order: bool, num_shards: int, folder: str
) -> tuple[NgramTable, DataFrame]:
    """Aggregate and write the n-grams of one order. Return their table and the blocks for the next lower order."""
    lower_order_sharding = _build_ngram_sharding(length - 1, num_shards)

    def write_ngram_shard(shard: int, partial_counts: np.ndarray) -> pa.Table:
        ngrams = _sum_by_ngram(partial_counts, length)
        counts = ngrams[length]
        summary = {
            "shard": shard,
            "path": write_shard(folder, _hash_ngrams(ngrams[:length]), ngrams[length:]),
            "count_sum": counts.sum(),
            "count_of_counts": np.bincount(np.minimum(counts, 5), minlength=6)[1:],
        }
        rows = [summary]
        if length > 1:
            for contribution in _lower_order_contributions(
                ngrams[: length + 1].compress(counts > 0, axis=1)
            ):
                rows += lower_order_sharding.deal(contribution)
        return pa.Table.from_pylist(rows, _ORDER_ARROW_SCHEMA)

    # Lower-order blocks are already materialised, so they can be shuffled in several passes.
    num_passes = 1 if is_top_order else min(_WAVES, num_shards)
    chunks = [
        blocks.filter(F.floor(F.col("shard") * num_passes / num_shards) == index)
        for index in range(num_passes)
    ]
    results = [
        write_table(
            reduce_shards(
                chunk,
                _build_ngram_sharding(length, num_shards),
                write_ngram_shard,
                _ORDER_SCHEMA,
            )
        )
        for chunk in chunks
    ]
    shard_outputs = reduce(DataFrame.union, results)
    summaries = shard_outputs.filter(F.col("path").isNotNull()).drop("block").collect()
    table = NgramTable(
        ShardedHashMap(
            num_shards,
            1 if is_top_order else 1 + _CONTEXT_FIELDS,
            {row.shard: row.path for row in summaries},
        ),
        sum(row.count_sum for row in summaries),
        [sum(row.count_of_counts[index] for row in summaries) for index in range(5)],
    )
    return table, shard_outputs.filter(F.col("path").isNull())


def _lower_order_contributions(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield partial records for the next lower order: suffix continuation counts, then prefix context statistics."""
    *ids, counts = ngrams
    length = len(ids) - 1
    suffixes = _sum_by_ngram(np.stack([*ids[1:], np.ones_like(counts)]), length)
    yield np.pad(suffixes, ((0, _CONTEXT_FIELDS), (0, 0)))
    prefixes = _sum_by_ngram(
        np.stack([*ids[:-1], counts, counts == 1, counts == 2, counts > 2]), length
    )
    yield np.insert(prefixes, length, 0, axis=0)


def _sum_by_ngram(records: np.ndarray, length: int) -> np.ndarray:
    """Group records by their first ``length`` fields (the word ids) and sum the remaining fields."""
    hashes = _hash_ngrams(records[:length])
    sort_indices = np.argsort(hashes)
    starts, _ = find_runs(hashes[sort_indices])
    aggregated = records.take(sort_indices[starts], axis=1)
    for field in range(length, len(records)):
        aggregated[field] = np.add.reduceat(records[field][sort_indices], starts)
    return aggregated


def _hash_ngrams(ids: np.ndarray) -> np.ndarray:
    hashes = np.zeros(ids.shape[1], dtype=np.uint64)
    for word_ids in ids:
        hashes = mix_hash(hashes + word_ids.view(np.uint64))
    return hashes


def _build_ngram_sharding(length: int, num_shards: int) -> Sharding:
    return Sharding(
        num_shards,
        lambda records: assign_shards(_hash_ngrams(records[:length]), num_shards),
    )


def _public_fields(value: object) -> dict:
    return {
        name: field for name, field in vars(value).items() if not name.startswith("_")
    }
