"""Topic modelling with probabilistic latent semantic analysis (Hofmann, 1999), fitted by batch EM.

Each iteration uses every word of every file. The model is a DataFrame with one row per word,
and only the per-topic totals are collected to the driver.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import prevent_filter_pushdown
from lexitally.models.sparse_blocks import (
    Block,
    build_block_matrix,
    random_vector,
    aggregate_blocks,
    vector_sum,
)
from lexitally.operators.ranking import top_k_per_group
from lexitally.session import (
    SHARED_GENERATED_CODE,
    empty_table,
    small_tasks,
    temporary_settings,
)
from lexitally.sources.scratch import materialize

# Number of updates to the per-file topic mixtures in each EM iteration, before the topics are updated.
MIXTURE_ITERATIONS = 15
# Added to every topic-word weight so that no word has zero probability.
SMOOTHING = 0.01

# Small enough for a batch's word probabilities to stay in the CPU cache across all mixture iterations.
_CELL_BATCH_SIZE = 4096


class TopicModel(NamedTuple):
    """``topic_words`` has ``topic, rank, word, weight``; ``file_topics`` has ``file_name`` instead of ``word``."""

    topic_words: DataFrame
    file_topics: DataFrame


def fit_topics(
    file_counts: DataFrame,
    topics: int = 16,
    words_per_topic: int = 20,
    iterations: int = 12,
    seed: int = 0,
) -> TopicModel:
    """Fit the model and return each topic's most probable words and each file's topic mixture.

    Counts are log-scaled; otherwise names repeated hundreds of times in a few files would dominate
    entire topics. Words are down-weighted if they occur in most files, since they do not distinguish
    topics, or in very few, since they link few files. Each file's weights sum to 1.
    """
    spark = file_counts.sparkSession
    with small_tasks(file_counts):
        counts = materialize(file_counts)
        files, words = (
            materialize(
                counts.select(name).distinct().withColumn("key", F.xxhash64(name))
            )
            for name in ("file_name", "word")
        )
    file_total = files.count()
    if file_total == 0:
        empty = empty_table(spark, "topic long, rank long, word string, weight double")
        return TopicModel(empty, empty.withColumnRenamed("word", "file_name"))

    cells = counts.dropna(subset="word").select(
        F.xxhash64("file_name"), F.xxhash64("word"), "cnt"
    )
    matrix = build_block_matrix(cells.toDF("row", "column", "cnt"))

    def collect_totals(df: DataFrame) -> np.ndarray:
        return np.array(df.agg(vector_sum(topics)).first()[0]) + SMOOTHING

    with temporary_settings(spark, SHARED_GENERATED_CODE):
        model = matrix.columns.withColumn(
            "vector", prevent_filter_pushdown(random_vector(topics, seed, 0.5, 1.5))
        )
        for _ in range(iterations):
            model = aggregate_blocks(
                matrix,
                model,
                partial(_word_weights, file_total, collect_totals(model)),
                "columns",
                topics,
            )
        totals = collect_totals(model)
        mixtures = aggregate_blocks(
            matrix, model, partial(_file_weights, file_total, totals), "rows", topics
        )
    return TopicModel(
        _top_words(model.join(words, "key"), totals, words_per_topic),
        _rank_file_topics(mixtures.join(files, "key")),
    )


def _word_weights(
    file_total: int, totals: np.ndarray, block: Block, model: np.ndarray
) -> np.ndarray:
    """Compute the block's contribution to the topic-word weights."""
    probs = (model + SMOOTHING) / totals[:, None]
    return probs * block.column_sums(
        *_fit_topic_mixtures(block, _cell_weights(file_total, block), probs)
    )


def _file_weights(
    file_total: int, totals: np.ndarray, block: Block, model: np.ndarray
) -> np.ndarray:
    """Compute the unnormalized topic weights of each file in the block."""
    return _fit_topic_mixtures(
        block, _cell_weights(file_total, block), (model + SMOOTHING) / totals[:, None]
    )[0]


def _cell_weights(file_total: int, block: Block) -> np.ndarray:
    doc_freq = block.totals
    damped_idf = np.log((file_total + 1) / doc_freq) * doc_freq / (doc_freq + 3)
    return (
        (1 + np.log(block.counts, dtype=np.float64)) * damped_idf[block.columns]
    ).astype(np.float32)


def _fit_topic_mixtures(
    block: Block, weights: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each file's topic mixture and each cell's ratio of observed to predicted weight."""
    probs_by_word = np.ascontiguousarray(probs.T)
    mixtures = np.empty((len(probs), len(block.lengths)))
    ratios = np.empty(len(weights))
    for rows, cells, mask in block.padded_rows(_CELL_BATCH_SIZE):
        cell_probs = np.ascontiguousarray(
            probs_by_word.take(block.columns[cells], axis=0).mT
        )
        observed = np.where(mask, weights[cells], np.float64(0))[:, None]
        mixture = np.ones((len(rows), 1, len(probs)))
        for _ in range(MIXTURE_ITERATIONS):
            mixture *= observed / (mixture @ cell_probs) @ cell_probs.mT
        mixtures[:, rows] = mixture[:, 0].T
        ratios[cells[mask]] = (observed / (mixture @ cell_probs))[:, 0][mask]
    return mixtures, ratios


def _top_words(model: DataFrame, totals: np.ndarray, k: int) -> DataFrame:
    probs = F.zip_with(
        "vector", F.lit(totals.tolist()), lambda weight, total: weight / total
    )
    entries = model.select("word", F.posexplode(probs).alias("topic", "weight"))
    entries = entries.withColumn("topic", F.col("topic").cast("long"))
    return top_k_per_group(entries, [F.desc("weight"), F.asc("word")], k, by=["topic"])


def _rank_file_topics(mixtures: DataFrame) -> DataFrame:
    total = F.aggregate("vector", F.lit(0.0), lambda acc, weight: acc + weight).alias(
        "total"
    )
    entries = F.transform(
        "vector",
        lambda weight, topic: F.struct(
            -weight, topic.alias("topic"), weight.alias("weight")
        ),
    )
    return mixtures.select(
        "file_name", total, F.posexplode(F.sort_array(entries)).alias("place", "part")
    ).select(
        F.col("part.topic").cast("long").alias("topic"),
        (F.col("place") + 1).cast("long").alias("rank"),
        "file_name",
        (F.col("part.weight") / F.col("total")).alias("weight"),
    )
