"""Test models against dense NumPy implementations and on synthetic corpora with known structure."""

import hashlib
import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexitally import TokenRules
from lexitally.models import sparse_blocks, word_search, word_vectors
from lexitally.models.clustering import cluster_files
from lexitally.models.topics import fit_topics
from lexitally.plans import models
from tests import brute_force
from tests.helpers import create_df, collect_sorted, texts

SCHEMA = "file_name string, word string, cnt long"


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def create_counts_df(spark, file_counts):
    return create_df(
        spark,
        [
            (name, *entry)
            for name, counts in file_counts.items()
            for entry in counts.items()
        ],
        SCHEMA,
    )


def build_document_term_matrix(file_counts, vocabulary=None):
    vocabulary = vocabulary or sorted(set().union(*file_counts.values()))
    return np.array(
        [[counts[word] for word in vocabulary] for counts in file_counts.values()],
        float,
    )


def build_term_frequency_matrix(file_counts):
    features = [
        word for word, _ in brute_force.top(sum(file_counts.values(), Counter()))
    ]
    return build_document_term_matrix(file_counts, features) / [
        [counts.total()] for counts in file_counts.values()
    ]


def assert_neighbours_near_optimal(neighbours, file_counts):
    counts = build_document_term_matrix(file_counts)
    index = {name: i for i, name in enumerate(file_counts)}
    tfidf = counts * np.log(len(file_counts) / (counts > 0).sum(axis=0))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    similarities = tfidf @ tfidf.T
    np.fill_diagonal(similarities, 0)

    assert max(Counter(name for name, _, _ in neighbours).values()) <= 5
    for name, neighbour, similarity in neighbours:
        assert (
            0 < similarity == pytest.approx(similarities[index[name], index[neighbour]])
        )
    assert (
        sum(similarity for _, _, similarity in neighbours)
        >= 0.95 * np.sort(similarities)[:, -5:].sum()
    )


def test_similar_files_are_near_optimal(spark, data_dir):
    assert_neighbours_near_optimal(
        collect_sorted(models.similar_files(spark, data_dir)),
        brute_force.counts_by(data_dir, "file_name"),
    )


def assert_clusters_converged(clusters, file_counts, num_clusters):
    term_freqs = build_term_frequency_matrix(file_counts)
    by_name = {name: rest for name, *rest in clusters}
    totals, cluster_ids, distances = map(
        np.array, zip(*map(by_name.get, file_counts), strict=True)
    )
    centroids = np.array(
        [
            term_freqs[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(num_clusters)
        ]
    )
    centroid_distances = np.linalg.norm(term_freqs[:, None] - centroids, axis=2)

    assert len(clusters) == len(file_counts) and set(cluster_ids) == set(
        range(num_clusters)
    )
    assert list(totals) == [counts.total() for counts in file_counts.values()]
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(file_counts)), cluster_ids], abs=1e-12
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.99


def test_clustering_converges(spark, data_dir):
    assert_clusters_converged(
        collect_sorted(models.cluster_files(spark, data_dir)),
        brute_force.counts_by(data_dir, "file_name"),
        8,
    )


@pytest.mark.parametrize("different", [1, 3, 8])
def test_clustering_converges_with_mostly_duplicate_files(spark, different):
    file_counts = {
        f"f{n}": Counter(sea=3, wind=1 + (n if n < different else 0)) for n in range(60)
    }
    assert_clusters_converged(
        collect_sorted(cluster_files(create_counts_df(spark, file_counts))),
        file_counts,
        different,
    )


def test_genre_classifier_matches_naive_bayes(spark, tmp_path, data_dir):
    file_counts = brute_force.counts_by(data_dir, "file_name")
    labels = brute_force.labels(data_dir, "genre")
    test_set = {
        name
        for name in file_counts.keys() & labels
        if hashlib.md5(name.encode()).hexdigest()[0] in "012"
    }
    train_set = file_counts.keys() & labels.keys() - test_set
    genre_counts = defaultdict(Counter)
    for name in sorted(train_set, key=labels.get):
        genre_counts[labels[name]] += file_counts[name]
    vocabulary = sorted(set().union(*genre_counts.values()))
    smoothed = build_document_term_matrix(genre_counts, vocabulary) + 1
    log_priors = np.log(
        [sum(labels[name] == genre for name in train_set) for genre in genre_counts]
    )
    scores = (
        build_document_term_matrix(file_counts, vocabulary)
        @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        + log_priors
    )
    predicted = {
        name: list(genre_counts)[i]
        for name, i in zip(file_counts, scores.argmax(axis=1), strict=True)
    }
    splits = (
        dict.fromkeys(file_counts, "unlabelled")
        | dict.fromkeys(train_set, "train")
        | dict.fromkeys(test_set, "test")
    )

    actual = collect_sorted(models.genre_classifier(spark, data_dir, f"{tmp_path}/out"))

    assert actual == [
        (name, labels.get(name), splits[name], predicted[name])
        for name in sorted(file_counts)
    ]
    accuracy = (
        pytest.approx(np.mean([predicted[name] == labels[name] for name in test_set]))
        if test_set
        else None
    )
    summary = json.loads((tmp_path / "out" / "summary.json").read_text())
    assert summary == {"test_files": len(test_set), "accuracy": accuracy}


def test_author_attribution_minimizes_burrows_delta(spark, data_dir):
    patterns = brute_force.read_patterns(data_dir)
    labels = brute_force.labels(data_dir, "author")
    file_counts = defaultdict(Counter)
    for row in brute_force.corpus(data_dir):
        for token in brute_force.words(row["text"], patterns, shaped=False):
            file_counts[row["file_name"]][token] += 1
    term_freqs = build_term_frequency_matrix(file_counts)
    z_scores = dict(
        zip(
            file_counts,
            (term_freqs - term_freqs.mean(axis=0)) / term_freqs.std(axis=0),
            strict=True,
        )
    )
    author_vectors = defaultdict(list)
    for name in file_counts.keys() & labels:
        author_vectors[labels[name]].append(z_scores[name])
    nearest_authors = {
        name: min(
            (np.abs(z_scores[name] - np.mean(vectors, axis=0)).mean(), author)
            for author, vectors in author_vectors.items()
        )
        for name in sorted(file_counts.keys() - labels)
    }

    assert collect_sorted(models.attribute_authors(spark, data_dir)) == [
        (name, author, pytest.approx(delta))
        for name, (delta, author) in nearest_authors.items()
    ]


def test_topic_model_recovers_synthetic_themes(spark):
    rng = random.Random(11)
    file_counts = {
        f"{theme}-{n}": Counter(
            ["everywhere"] * 50 + [f"{theme}-{rng.randrange(40)}" for _ in range(120)]
        )
        for theme in ("sea", "war", "love")
        for n in range(20)
    }
    file_counts["stray-0"] = Counter(["unique"])

    model = fit_topics(
        create_counts_df(spark, file_counts), topics=6, words_per_topic=10
    )

    themes_by_topic = defaultdict(set)
    for topic, _, word, _ in collect_sorted(model.topic_words):
        themes_by_topic[topic].add(word.partition("-")[0])
    weight_sums = Counter()
    for topic, rank, name, weight in collect_sorted(model.file_topics):
        weight_sums[name] += weight
        if rank == 1 and name != "stray-0":
            assert themes_by_topic[topic] == {name.partition("-")[0]}
    assert weight_sums == pytest.approx(dict.fromkeys(file_counts, 1))


def test_topic_model_learns_mixtures_for_rare_themes_in_large_corpus(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse_blocks, "CELLS_PER_PIECE", 2000)
    rng = random.Random(12)
    file_counts = {
        f"{theme}-{n}": Counter(f"{theme}-{rng.randrange(200)}" for _ in range(150))
        for theme in range(110)
        for n in range(10)
    }
    file_counts["anthology-0"] = Counter(
        word for n in range(110) for word in file_counts[f"{n}-0"]
    )
    assert len(set().union(*file_counts.values())) > 20_000

    model = fit_topics(create_counts_df(spark, file_counts))

    top_topics = {
        name: (topic, weight)
        for topic, rank, name, weight in collect_sorted(model.file_topics)
        if rank == 1
    }
    assert (
        top_topics.keys() == file_counts.keys()
        and top_topics.pop("anthology-0")[1] < 0.2
    )
    assert min(weight for _, weight in top_topics.values()) > 0.2
    assert (
        len({word for _, _, word, _ in collect_sorted(model.topic_words)})
        > 0.9 * 16 * 20
    )
    agreement = [
        max(Counter(top_topics[f"{theme}-{n}"][0] for n in range(10)).values())
        for theme in range(110)
    ]
    assert np.mean(agreement) > 8


def test_topic_model_covers_all_files_in_edge_case_data(spark, odd_dir):
    items = collect_sorted(
        models.topic_model(spark, odd_dir).select("kind", "item").distinct()
    )

    assert {item for kind, item in items if kind == "file"} == brute_force.counts_by(
        odd_dir, "file_name"
    ).keys()
    assert (
        set()
        < {item for kind, item in items if kind == "word"}
        <= brute_force.word_counts(odd_dir).keys()
    )


def test_nearest_words_share_theme(spark):
    rng = random.Random(13)
    themes = rng.choices("abcdef", k=3000)
    lines = [
        " ".join(f"{theme}-{rng.randrange(20)}" for _ in range(6)) for theme in themes
    ]
    vectors_df = word_vectors.learn_word_vectors(
        texts(spark, None, "rare", *lines), TokenRules(), 8
    )

    neighbours = collect_sorted(word_search.nearest_words(vectors_df, k=5))

    assert len(neighbours) == 6 * 20 * 5
    assert all(
        word != neighbour and word[0] == neighbour[0]
        for word, _, neighbour, _ in neighbours
    )


def test_rare_words_with_shared_rare_context_are_nearest_neighbours(spark):
    rng = random.Random(14)
    lines = [
        " ".join(f"common{rng.randrange(300)}" for _ in range(8)) for _ in range(2000)
    ]
    lines += [
        f"{word}{n} alpha{n} beta{n} gamma{n} delta{n}"
        for n in range(10)
        for word in ("left", "right")
    ]
    vectors_df = word_vectors.learn_word_vectors(texts(spark, *lines), TokenRules())

    nearest = {
        word: neighbour
        for word, _, neighbour, _ in collect_sorted(
            word_search.nearest_words(vectors_df, k=1)
        )
    }

    assert [nearest[f"left{n}"] for n in range(10)] == [f"right{n}" for n in range(10)]


def test_recall_stays_high_with_vocabulary_100x_block_size(spark, monkeypatch):
    monkeypatch.setattr(word_search, "BLOCK_WORDS", 50)
    points = np.random.default_rng(3).normal(size=(5000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    true_neighbours = np.argsort(-points @ points.T, axis=1)[:, 1:11]
    vectors_df = create_df(
        spark,
        [(str(n), point) for n, point in enumerate(points)],
        "word string, vector array<double>",
    )

    actual = collect_sorted(word_search.nearest_words(vectors_df))

    assert (
        sum(
            int(neighbour) in true_neighbours[int(word)]
            for word, _, neighbour, _ in actual
        )
        >= 0.9 * true_neighbours.size
    )


def test_blocked_search_returns_near_optimal_neighbours(spark, monkeypatch):
    monkeypatch.setattr(word_search, "BLOCK_WORDS", 100)
    points = np.random.default_rng(2).normal(size=(801, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    similarities = points @ points.T - 2 * np.eye(len(points))
    vectors_df = create_df(
        spark,
        [(str(n), point) for n, point in enumerate(points)],
        "word string, vector array<double>",
    )

    actual = collect_sorted(word_search.nearest_words(vectors_df, k=3))

    assert all(
        similarity == pytest.approx(similarities[int(word), int(neighbour)])
        for word, _, neighbour, similarity in actual
    )
    assert (
        sum(similarity for *_, similarity in actual)
        >= 0.98 * np.sort(similarities)[:, -3:].sum()
    )


def test_every_word_with_context_has_neighbours(spark, odd_dir, as_if_large):
    context_words = {
        word
        for row in brute_force.corpus(odd_dir)
        if len(set(row["words"])) > 1
        for word in row["words"]
    }
    neighbour_counts = Counter(
        word for word, *_ in collect_sorted(models.word_neighbours(spark, odd_dir))
    )

    assert neighbour_counts == dict.fromkeys(context_words, 10)
