"""Learn word vectors from co-occurrence counts.

The vectors are a truncated SVD of the full word-context matrix of positive pointwise mutual information
(PPMI; Levy, Goldberg and Dagan, 2015), computed by subspace iteration. The matrix, the basis and the
vectors all stay distributed; only a ``dimensions`` x ``dimensions`` Gram matrix is collected.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import prevent_filter_pushdown
from lexitally.models.sparse_blocks import (
    Block,
    BlockMatrix,
    as_matrix,
    pack_blocks,
    random_vector,
    aggregate_blocks,
)
from lexitally.operators.nearby import find_cooccurring_pairs, rebatch_by_word_count
from lexitally.operators.tokens import word_sequences
from lexitally.rules import TokenRules
from lexitally.session import SHARED_GENERATED_CODE, small_tasks, temporary_settings
from lexitally.sources.scratch import materialize

# Raising context counts to this power stops rare contexts from dominating.
CONTEXT_SMOOTHING = 0.75
POWER_ITERATIONS = 3
# Weight of the random projection added to the basis. Words that co-occur only with each other lie
# outside the leading singular subspace, and this component keeps them distinguishable.
RANDOM_SHARE = 0.01
# Number of corpus tokens per block of the co-occurrence matrix.
WORDS_PER_BLOCK = 6_000_000
# Number of top words whose frequency rank is broadcast. The rank only determines which block stores a pair.
RANKED_WORDS = 500_000

_WORDS_AT_ONCE = 2_000_000


def learn_word_vectors(
    lines: DataFrame,
    rules: TokenRules,
    dimensions: int = 32,
    window: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return unit vectors as ``word, vector`` for every word that co-occurs with another within ``window`` tokens."""
    with small_tasks(lines):
        sequences = materialize(word_sequences(lines.select("text"), rules))
        vocabulary = (
            sequences.select(F.explode("words").alias("word"))
            .groupBy("word")
            .agg(F.count("*").alias("cnt"))
        )
        words = materialize(vocabulary.withColumn("key", F.xxhash64("word")))
    pairs = _count_pairs(sequences, words, window)
    all_contexts = pairs.columns.agg(F.sum(F.pow("total", CONTEXT_SMOOTHING))).first()[
        0
    ]

    def multiply(
        vectors: DataFrame, product_fn: Callable[..., np.ndarray], *args: np.ndarray
    ) -> DataFrame:
        return aggregate_blocks(
            pairs,
            vectors,
            partial(product_fn, all_contexts, *args),
            "columns",
            dimensions,
        )

    init_bound = (3 / max(words.count(), 1)) ** 0.5
    init_vector = random_vector(dimensions, seed, -init_bound, init_bound)
    basis = pairs.columns.withColumn("vector", init_vector)
    orthonormalizer = np.eye(dimensions)
    with temporary_settings(lines.sparkSession, SHARED_GENERATED_CODE):
        for _ in range(POWER_ITERATIONS):
            basis = multiply(multiply(basis, _project, orthonormalizer), _project_back)
            orthonormalizer = _orthonormalizer(basis, dimensions)
        mixing_matrix = np.hstack([orthonormalizer, RANDOM_SHARE * np.eye(dimensions)])
        projected = multiply(
            basis.withColumn("vector", F.concat("vector", init_vector)),
            _project,
            mixing_matrix,
        )

    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    nonzero = (
        projected.join(words, "key")
        .withColumn("length", prevent_filter_pushdown(norm))
        .filter(F.col("length") > 0)
    )
    return materialize(
        nonzero.select(
            "word", F.transform("vector", lambda x: x / F.col("length")).alias("vector")
        )
    )


def _count_pairs(sequences: DataFrame, words: DataFrame, window: int) -> BlockMatrix:
    """Build the word co-occurrence matrix. A column's ``total`` counts all pairs that contain its word.

    Each pair is stored once, in the row of its less frequent word. Most words then appear in only one
    block, so only the vectors of the few frequent words are replicated to many blocks.
    """
    sc = sequences.sparkSession.sparkContext
    num_blocks = max(
        (words.agg(F.sum("cnt")).first()[0] or 0) // WORDS_PER_BLOCK + 1,
        sc.defaultParallelism,
    )
    ranked = (
        words.filter(F.col("cnt") > 1)
        .orderBy(F.desc("cnt"), "key")
        .limit(RANKED_WORDS)
        .select("key")
    )
    frequent_keys = sc.broadcast(ranked.toArrow()["key"].combine_chunks())

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_word_count(batches, _WORDS_AT_ONCE):
            yield _build_cooccurrence_lists(batch["words"], frequent_keys.value, window)

    hashed = sequences.select(
        F.transform("words", lambda word: F.xxhash64(word)).alias("words")
    )
    lists = hashed.mapInArrow(
        count_cooccurrences, "row long, columns array<long>, counts array<int>"
    )
    return pack_blocks(
        lists, F.pmod("row", F.lit(num_blocks)), num_blocks, _merge_cooccurrence_lists
    )


def _build_cooccurrence_lists(
    lines: pa.ListArray, frequent_keys: pa.Array, window: int
) -> pa.RecordBatch:
    """Return, for each word (``row``), the more frequent words it co-occurs with and the pair counts."""
    encoded = lines.flatten().dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    order = np.lexsort(
        (
            keys,
            pc.index_in(keys, frequent_keys).fill_null(len(frequent_keys)).to_numpy(),
        )
    )
    keys = keys[order]
    codes = np.argsort(order)[encoded.indices.to_numpy()]
    _, more_frequent, less_frequent = find_cooccurring_pairs(lines, codes, window)
    pairs, counts = np.unique(
        less_frequent * len(keys) + more_frequent, return_counts=True
    )
    rows, starts = np.unique(pairs // len(keys), return_index=True)
    split_by_row = partial(pa.ListArray.from_arrays, np.append(starts, len(pairs)))
    lists = {
        "columns": split_by_row(keys[pairs % len(keys)]),
        "counts": split_by_row(counts.astype(np.int32)),
    }
    return pa.record_batch({"row": keys[rows]} | lists)


def _merge_cooccurrence_lists(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, Block]:
    """Sum co-occurrence lists into a block whose rows and columns share the same word keys."""
    context_keys = pc.list_flatten(lists["columns"])
    keys = np.union1d(pc.unique(lists["row"]), pc.unique(context_keys))
    rows = np.searchsorted(keys, lists["row"].to_numpy())
    cells = np.repeat(
        rows * len(keys), pc.list_value_length(lists["columns"]).to_numpy()
    )
    cells += pc.index_in(context_keys, pa.array(keys)).to_numpy()
    counts = pc.list_flatten(lists["counts"]).to_numpy()[np.argsort(cells)]
    cells.sort()
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    (rows, columns), counts = np.divmod(cells[starts], len(keys)), np.add.reduceat(
        counts, starts, dtype=np.int64
    )
    totals = np.bincount(rows, counts, len(keys)) + np.bincount(
        columns, counts, len(keys)
    )
    return (
        keys,
        keys,
        Block(np.bincount(rows, minlength=len(keys)), columns, counts, totals),
    )


def _compute_ppmi(all_contexts: float, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Compute the PPMI of each pair, first with its column as the context and then with its row."""
    context_probs = block.totals**CONTEXT_SMOOTHING / all_contexts

    def positive_pmi(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.log(block.counts / block.totals[words] / context_probs[contexts]), 0
        ).astype(np.float32)

    return positive_pmi(block.rows, block.columns), positive_pmi(
        block.columns, block.rows
    )


def _project(
    all_contexts: float, transform: np.ndarray, block: Block, basis: np.ndarray
) -> np.ndarray:
    """Multiply this block of the PPMI matrix by the transformed basis."""
    (forward, backward), basis = _compute_ppmi(all_contexts, block), transform @ basis
    return block.row_sums(basis, forward) + block.column_sums(basis, backward)


def _project_back(all_contexts: float, block: Block, vectors: np.ndarray) -> np.ndarray:
    """Multiply this block of the transposed PPMI matrix by the vectors."""
    forward, backward = _compute_ppmi(all_contexts, block)
    return block.column_sums(vectors, forward) + block.row_sums(vectors, backward)


def _orthonormalizer(basis: DataFrame, dimensions: int) -> np.ndarray:
    """Return the inverse square root of the basis's Gram matrix, zeroing directions with negligible eigenvalues."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"]).astype(np.float64)
            yield pa.record_batch(
                {
                    "index": np.arange(dimensions**2),
                    "value": (matrix.T @ matrix).ravel(),
                }
            )

    sums = (
        basis.select("vector")
        .mapInArrow(compute_partial_gram, "index long, value double")
        .groupBy("index")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    eigvals, eigvecs = np.linalg.eigh(
        np.bincount(indices, values, dimensions**2).reshape(dimensions, dimensions)
    )
    is_nonzero = eigvals > 1e-12 * eigvals.max()
    return (
        eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero]) @ eigvecs[:, is_nonzero].T
    )
