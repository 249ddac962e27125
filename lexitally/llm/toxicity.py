"""A toxicity classifier trained by weak supervision.

Lexicon and regex voters (labelling functions) run on every document. A generative label model estimates
their accuracies and correlations from the votes on the whole corpus and converts votes to probabilities.
A logistic regression over terms and votes is then trained on these soft labels and used to score texts.

Manual labels are optional. They are used to mine lexicons for the languages in the corpus and to anchor
the label model. The regression is never trained on them directly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.arrays import list_array, mix_hash
from lexitally.llm.examples import (
    get_consistent_labels,
    sample_by_probability,
    sample_texts,
)
from lexitally.llm.frames import apply_model, repartition_if_small, write_table
from lexitally.llm.label_model import UNLABELLED, LabelModel, fit_label_model, sigmoid
from lexitally.llm.lexicons import TermIndex, mine_terms, term_array
from lexitally.llm.shingles import shingle_sets
from lexitally.llm.voters import (
    SEED_LEXICONS,
    SEED_PATTERNS,
    VoterEnsemble,
    split_into_lexicons,
)

# MinHash signature length and words per shingle. Examples that share any MinHash value count as near-duplicates.
_MIN_HASHES, _SHINGLE_WIDTH = 4, 5


@dataclass(frozen=True)
class LinearClassifier:
    """A logistic regression with one weight per term, followed by one per voter, plus a bias."""

    terms: pa.Array
    voters: VoterEnsemble
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        row_indices, feature_indices = _extract_features(self.terms, self.voters, texts)
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(row_indices, self.weights[feature_indices], len(texts))
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The trained classifier, plus the voters and label model used to train it, kept for inspection."""

    classifier: LinearClassifier
    voters: VoterEnsemble
    label_model: LabelModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = SEED_PATTERNS,
    max_examples: int = 20_000,
    max_terms: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, fitting the label model on all documents.

    ``max_examples`` caps both the manually labelled sample used to mine lexicons and the soft-labelled
    sample used to fit the regression; ``max_terms`` caps the terms mined from each. The soft-labelled
    sample is stratified by posterior and voter so that rare types of abuse are represented.
    Null and conflicting labels are ignored. With no rows or no votes, every text gets a low score.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if labels is not None:
        labels = write_table(get_consistent_labels(labels, id_col, label_col))
        examples = _drop_near_duplicate_examples(
            sample_texts(texts, max_examples, labels)
        )
        lexicons = {**lexicons, **split_into_lexicons(mine_terms(examples, max_terms))}
    voters = VoterEnsemble(lexicons, patterns)
    votes = write_table(
        texts.select(
            "id", apply_model(voters, VoterEnsemble.vote, "long", "text").alias("votes")
        )
    )
    label_model = _fit_to_corpus(votes, labels, voters)

    def predict_posterior(
        models: tuple[VoterEnsemble, LabelModel], batch: pa.Array
    ) -> pa.Array:
        return pa.array(models[1].posterior(models[0].vote(batch).to_numpy()))

    soft_label = apply_model((voters, label_model), predict_posterior, "double", "text")
    sampling_probs = _stratified_probabilities(votes, label_model, max_examples)
    unlabelled = _drop_near_duplicate_examples(
        sample_by_probability(texts, max_examples, sampling_probs)
    )
    training_set = repartition_if_small(
        write_table(unlabelled.withColumn("label", soft_label))
    )
    classifier = _fit_classifier(
        training_set, term_array(mine_terms(training_set, max_terms)), voters
    )
    return ToxicityModel(classifier, voters, label_model)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the text as a whole is toxic.

    Null and empty texts score the same as texts with no matching features. Each term counts once,
    regardless of position or text length. Every row is scored regardless of id, and identical texts get
    identical scores. Other columns pass through, but an existing ``score`` column is overwritten.
    """
    return docs.withColumn(
        "score",
        apply_model(model.classifier, LinearClassifier.score, "double", text_col),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, unchanged."""
    return docs.filter(
        apply_model(model.classifier, LinearClassifier.score, "double", text_col)
        < threshold
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate a bounded sample using MinHash.

    Otherwise, every rare word in a heavily duplicated toxic text would look like an abusive term.
    """

    def compute_minhashes(salts: np.ndarray, batch: pa.Array) -> pa.Array:
        shingles_by_row = shingle_sets(batch, _SHINGLE_WIDTH)
        signatures = [
            mix_hash(shingles ^ salts[:, None]).min(axis=1, initial=2**64 - 1)
            for shingles in shingles_by_row
        ]
        return list_array(
            np.concatenate(signatures).view(np.int64),
            np.full(len(signatures), len(salts)),
        )

    examples = repartition_if_small(write_table(examples))
    signature = apply_model(
        mix_hash(np.arange(_MIN_HASHES)), compute_minhashes, "array<long>", "text"
    )
    min_ids = (
        examples.select("id", F.explode(signature).alias("hash"))
        .groupBy("hash")
        .agg(F.min("id").alias("id"))
    )
    deduplicated_ids = write_table(
        min_ids.groupBy("id").count().filter(F.col("count") == _MIN_HASHES)
    )
    return examples.join(F.broadcast(deduplicated_ids), "id", "left_semi")


def _fit_to_corpus(
    votes: DataFrame, labels: DataFrame | None, voters: VoterEnsemble
) -> LabelModel:
    labelled = (
        votes.withColumn("label", F.lit(UNLABELLED))
        if labels is None
        else votes.join(labels, "id", "left")
    )
    histogram = (
        labelled.fillna({"label": UNLABELLED})
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    sorted_histogram = histogram.sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    return fit_label_model(
        *(column.to_numpy() for column in sorted_histogram.columns), len(voters.names)
    )


def _stratified_probabilities(
    votes: DataFrame, label_model: LabelModel, max_rows: int
) -> DataFrame:
    """Return stratified sampling probabilities as ``id, chance``.

    The sample is balanced across predicted classes (toxic or clean), then across voters within each class.
    Each text is assigned to the rarest voter that fires on it. Texts with no votes form their own stratum.
    """
    votes = write_table(
        votes.dropna(subset="id").groupBy("id").agg(F.max("votes").alias("votes"))
    )
    histogram = votes.groupBy("votes").count().toArrow()
    vote_masks, counts = (column.to_numpy() for column in histogram.columns)
    vote_matrix = _unpack_votes(vote_masks, len(label_model.parents))
    rarest_voters = np.where(
        vote_masks > 0,
        np.where(vote_matrix, counts @ vote_matrix, np.inf).argmin(axis=1) + 1,
        0,
    )
    classes = (label_model.posterior(vote_masks) >= 0.5).astype(int)

    sampling_probs = np.zeros(len(vote_masks))
    for class_id, quota in enumerate(
        _allocate_sample_sizes(np.bincount(classes, counts), max_rows)
    ):
        strata = rarest_voters[classes == class_id]
        sizes = np.bincount(strata, counts[classes == class_id])
        sampling_probs[classes == class_id] = (
            _allocate_sample_sizes(sizes, quota)[strata] / sizes[strata]
        )
    prob_lookup = votes.sparkSession.createDataFrame(
        pa.table({"votes": vote_masks, "chance": sampling_probs})
    )
    return votes.join(F.broadcast(prob_lookup), "votes").select("id", "chance")


def _allocate_sample_sizes(stratum_sizes: np.ndarray, quota: float) -> np.ndarray:
    """Split ``quota`` evenly across strata, reallocating what small strata cannot fill to larger ones."""
    allocations = np.zeros(len(stratum_sizes))
    for rank, stratum in enumerate(np.argsort(stratum_sizes)):
        allocations[stratum] = min(
            stratum_sizes[stratum],
            (quota - allocations.sum()) / (len(stratum_sizes) - rank),
        )
    return allocations


def _unpack_votes(vote_masks: np.ndarray, num_voters: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(num_voters) & 1


def _extract_features(
    terms: pa.Array, voters: VoterEnsemble, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse row and feature indices for matched terms and firing voters, sorted by row.

    Voter features are indexed after term features.
    """
    index = TermIndex(texts)
    term_rows, term_indices = index.find(terms)
    voter_rows, voter_indices = np.nonzero(
        _unpack_votes(voters.vote(texts, index).to_numpy(), len(voters.names))
    )
    row_indices = np.concatenate([term_rows, voter_rows])
    feature_indices = np.concatenate([term_indices, len(terms) + voter_indices])
    order = np.argsort(row_indices, kind="stable")
    return row_indices[order], feature_indices[order]


def _fit_classifier(
    examples: DataFrame,
    terms: pa.Array,
    voters: VoterEnsemble,
    num_steps: int = 400,
    l2_penalty: float = 0.03,
) -> LinearClassifier:
    """Fit an L2-regularised logistic regression on soft labels using AdaGrad.

    Only ids, labels and feature indices are collected to the driver, not the texts.
    """

    def featurise(
        feature_spec: tuple[pa.Array, VoterEnsemble], batch: pa.Array
    ) -> pa.Array:
        row_indices, feature_indices = _extract_features(*feature_spec, batch)
        return list_array(
            feature_indices.astype(np.int32),
            np.bincount(row_indices, minlength=len(batch)),
        )

    features = apply_model((terms, voters), featurise, "array<int>", "text")
    table = (
        examples.select("id", "label", features.alias("features"))
        .toArrow()
        .sort_by("id")
    )
    feature_lists = table["features"].combine_chunks()
    labels = table["label"].to_numpy()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()

    # The last parameter is the bias. It is initialised to, and regularised towards, a low-toxicity prior.
    prior = np.append(np.zeros(len(terms) + len(voters.names)), -3.0)
    parameters = prior.copy()
    sum_squared_grads = np.full(len(prior), 1.0)
    for _ in range(num_steps):
        errors = (
            sigmoid(
                parameters[-1]
                + np.bincount(row_indices, parameters[feature_indices], len(labels))
            )
            - labels
        )
        gradient = np.append(
            np.bincount(feature_indices, errors[row_indices], len(prior) - 1),
            errors.sum(),
        )
        gradient += l2_penalty * (parameters - prior)
        sum_squared_grads += gradient**2
        parameters -= gradient / np.sqrt(sum_squared_grads)
    return LinearClassifier(terms, voters, parameters[:-1], float(parameters[-1]))
