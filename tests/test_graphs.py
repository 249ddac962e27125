"""Test centrality and connected components against brute-force results."""

from collections import Counter
from itertools import pairwise

import pytest

from lexitally import TokenRules
from lexitally.operators.graphs import connected_components, word_centrality
from lexitally.operators.phrases import count_bigrams
from lexitally.plans import contexts
from tests import brute_force
from tests.helpers import create_df, collect_sorted, texts


def expected_page_rank(sequences, iterations):
    words = {word for sequence in sequences for word in sequence}
    edge_weights = Counter(
        edge for sequence in sequences for edge in pairwise(sequence)
    )
    out_degree = Counter(word for word, _ in edge_weights.elements())
    scores = dict.fromkeys(words, 1 / len(words))
    for _ in range(iterations):
        dangling_mass = sum(
            score for word, score in scores.items() if not out_degree[word]
        )
        next_scores = dict.fromkeys(words, (0.15 + 0.85 * dangling_mass) / len(words))
        for (src, dst), weight in edge_weights.items():
            next_scores[dst] += 0.85 * scores[src] * weight / out_degree[src]
        scores = next_scores
    return pytest.approx(scores, rel=1e-9)


def test_corpus_centrality_matches_page_rank(spark, odd_dir):
    sequences = [row["words"] for row in brute_force.corpus(odd_dir)]
    assert dict(
        collect_sorted(contexts.word_graph_rank(spark, odd_dir))
    ) == expected_page_rank(sequences, 20)


@pytest.mark.parametrize(
    "lines",
    [
        [f"hub leaf{i} hub hub" for i in range(30)] + ["alone", "leaf1 end"],
        ["one two one"],
        ["alone", "apart"],
    ],
    ids=["split hub", "no dead end", "no link"],
)
def test_centrality_handles_edge_cases(spark, as_if_large, lines):
    scores_df = word_centrality(
        count_bigrams(texts(spark, *lines), TokenRules()), iterations=3
    )
    assert dict(collect_sorted(scores_df)) == expected_page_rank(
        [line.split() for line in lines], 3
    )


def test_long_chain_forms_single_component(spark):
    edges = (
        [(node, node + 1) for node in range(299)]
        + [(1000, node) for node in range(1001, 1100)]
        + [(5, 6)]
    )
    labels = dict(
        collect_sorted(
            connected_components(create_df(spark, edges, "node long, other long"))
        )
    )
    assert Counter(labels.values()) == {labels[0]: 300, labels[1000]: 100}
