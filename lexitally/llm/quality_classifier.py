"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Each hashed word or character n-gram feature has a learned embedding. A document's embeddings are
mean-pooled, and a softmax layer outputs the probabilities of "bad" and "good". Each task runs stochastic
gradient descent on its own shard of the examples, and the models are averaged after each round.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.arrays import iter_row_slices
from lexitally.llm.blocks import apply_per_shard
from lexitally.llm.examples import get_consistent_labels, sample_texts
from lexitally.llm.frames import apply_model, write_table
from lexitally.llm.subwords import SubwordFeatures

# Features take about 35 bytes per byte of text.
_TRAINING_SLICE_BYTES = 2**20
_SCORING_SLICE_BYTES = 2**19
# Models are serialised in half precision; training and averaging use single precision.
_STORAGE_DTYPE = np.float16


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. ``max_examples`` caps the training set, and each round averages ``workers`` fixed-size models."""

    buckets: int = 2**18
    dimensions: int = 8
    max_examples: int = 12_000
    workers: int = 6
    rounds: int = 3
    # Minimum updates per worker per round. Small shards run extra epochs to reach it.
    min_steps: int = 1500
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: an embedding per feature bucket and an output vector for each of the two classes."""

    embeddings: np.ndarray
    output: np.ndarray

    def log_odds(self) -> np.ndarray:
        """Return each bucket's log-odds weight for "good". Both layers are linear, so these suffice for scoring."""
        bad_weights, good_weights = self.output.astype(np.float64)
        return (self.embeddings * (good_weights - bad_weights)).sum(axis=1)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> SubwordClassifier:
    """Train on the full text of at most ``settings.max_examples`` labelled documents; label 1 means good.

    The result does not depend on partitioning. Null and conflicting labels are ignored, and examples
    are deduplicated by id. With no training examples, the model scores every text 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = write_table(
        sample_texts(
            texts,
            settings.max_examples,
            get_consistent_labels(labels, id_col, label_col),
        )
    )
    shape = settings.buckets, settings.dimensions
    initial_embeddings = (
        np.random.default_rng(settings.seed).uniform(-1, 1, shape) / settings.dimensions
    )
    model = SubwordClassifier(
        initial_embeddings.astype(_STORAGE_DTYPE),
        np.zeros((2, settings.dimensions), dtype=_STORAGE_DTYPE),
    )
    for round_number in range(settings.rounds):
        model = _train_round(examples, model, settings, round_number)
    return model


def score_quality(
    docs: DataFrame, model: SubwordClassifier, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that the full text is good.

    Null or blank text is scored on its end-of-text marker alone. Every row is scored regardless of id or length,
    and identical texts get identical scores. Other columns pass through; an existing ``score`` is overwritten.
    """
    return docs.withColumn("score", _score(docs, model, text_col))


def drop_low_quality(
    docs: DataFrame,
    model: SubwordClassifier,
    threshold: float = 0.7,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. An untrained model keeps every row."""
    return (
        docs.filter(_score(docs, model, text_col) >= threshold)
        if model.output.any()
        else docs
    )


def _score(docs: DataFrame, model: SubwordClassifier, text_col: str) -> Column:
    def predict_proba(bucket_log_odds: np.ndarray, texts: pa.Array) -> pa.Array:
        log_odds = SubwordFeatures(texts, len(bucket_log_odds)).mean(bucket_log_odds)
        return pa.array(np.exp(log_odds - np.logaddexp(0, log_odds)))

    return apply_model(
        model.log_odds(),
        predict_proba,
        "double",
        text_col,
        slice_bytes=_SCORING_SLICE_BYTES,
    )


def _train_round(
    examples: DataFrame,
    model: SubwordClassifier,
    settings: TrainingSettings,
    round_number: int,
) -> SubwordClassifier:
    learning_rate = settings.learning_rate * (1 - round_number / settings.rounds)

    def train_shard(shard: pa.Table) -> pa.Table:
        trained = _run_adagrad(
            model,
            shard.sort_by("lot"),
            learning_rate,
            math.ceil(settings.min_steps / len(shard)),
        )
        return _serialize_parameters(
            np.concatenate([trained.embeddings, trained.output])
        ).append_column("shard", shard["shard"][:1])

    def average_models(results: pa.Table) -> pa.Table:
        models = [
            np.frombuffer(row, _STORAGE_DTYPE)
            for row in results.sort_by("shard")["parameters"].to_pylist()
        ]
        return _serialize_parameters(np.mean(models, axis=0, dtype=np.float32))

    shuffle_key = F.xxhash64(F.lit(settings.seed), F.lit(round_number), "id")
    sharded = examples.select(
        "text",
        "label",
        shuffle_key.alias("lot"),
        F.pmod(shuffle_key, F.lit(settings.workers)).alias("shard"),
    )
    shard_models = apply_per_shard(
        sharded, settings.workers, train_shard, "parameters binary, shard long"
    )
    averaged = write_table(
        shard_models.groupBy().applyInArrow(average_models, "parameters binary")
    ).collect()
    if not averaged:
        return model
    parameters = np.frombuffer(averaged[0].parameters, _STORAGE_DTYPE).reshape(
        -1, settings.dimensions
    )
    return SubwordClassifier(parameters[:-2], parameters[-2:])


def _serialize_parameters(parameters: np.ndarray) -> pa.Table:
    return pa.table({"parameters": [parameters.astype(_STORAGE_DTYPE).tobytes()]})


def _run_adagrad(
    model: SubwordClassifier, examples: pa.Table, learning_rate: float, epochs: int
) -> SubwordClassifier:
    """Minimise cross-entropy loss with AdaGrad, making one update per example per epoch."""
    embeddings = model.embeddings.astype(np.float32)
    output = model.output.astype(np.float32)
    embedding_accumulator = np.full(len(embeddings), 1e-2, dtype=np.float32)
    output_accumulator = 1e-2
    texts = examples["text"].combine_chunks()
    is_good = examples["label"].to_numpy() == 1
    for row_slice in iter_row_slices(texts, _TRAINING_SLICE_BYTES):
        features = SubwordFeatures(texts[row_slice], len(embeddings))
        bags = [
            (*features.bag(text_index), int(label))
            for text_index, label in enumerate(is_good[row_slice])
        ]
        for buckets, weights, label in bags * epochs:
            vectors = embeddings.take(buckets, axis=0)
            hidden = weights @ vectors
            logits = output @ hidden
            errors = np.exp(logits - np.logaddexp(*logits))
            errors[label] -= 1
            hidden_gradient = errors @ output
            output_gradient = np.outer(errors, hidden)

            output_accumulator += float(np.square(output_gradient).sum())
            output -= learning_rate / math.sqrt(output_accumulator) * output_gradient
            bucket_accumulator = embedding_accumulator[buckets] + weights**2 * (
                hidden_gradient @ hidden_gradient
            )
            embedding_accumulator[buckets] = bucket_accumulator
            embeddings[buckets] = vectors - np.outer(
                learning_rate * weights / np.sqrt(bucket_accumulator), hidden_gradient
            )
    return SubwordClassifier(embeddings, output)
