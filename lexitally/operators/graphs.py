"""Iterative graph algorithms built from joins and aggregations, checkpointed to shared storage to truncate lineage."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.counts import sum_counts_where
from lexitally.operators.joins import join_lookup
from lexitally.session import (
    SHARED_GENERATED_CODE,
    get_shuffle_partitions,
    temporary_settings,
)
from lexitally.sources.scratch import materialize

# Scores are checkpointed at this interval, which bounds the recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 10
# Adjacency lists are split into chunks of about this length to spread a high-degree node across tasks.
LINKS_PER_PIECE = 100_000
# Maximum scores per task for a hash join. Above this, a sort-merge join is used, which can spill.
MAX_HASHED_SCORES = 1_000_000
# ID of the virtual node that holds the base score shared by all words.
_EVERYONE = -1


def word_centrality(
    bigram_counts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each word in the directed bigram graph, returning ``word, score``.

    A word's score is the sum of its incoming contributions plus a uniform base score. The base score
    is propagated through the graph as one virtual node, so each iteration is a single join and
    aggregation, with no global total to wait for.
    """
    bigrams = materialize(bigram_counts)
    nodes = materialize(
        bigrams.groupBy(F.col("first_word").alias("word"))
        .agg(
            sum_counts_where(F.col("second_word").isNotNull()).alias("outgoing"),
            F.greatest(
                F.ceil(F.count("second_word") / LINKS_PER_PIECE), F.lit(1)
            ).alias("pieces"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    vocab_size = max(nodes.count(), 1)
    graph = materialize(_build_adjacency_lists(bigrams, nodes, damping, vocab_size))

    is_virtual_node = F.col("node") == _EVERYONE
    initial_cols = [
        _piece_count_for_all_words(vocab_size).alias("pieces"),
        F.lit(1 / vocab_size).alias("held"),
    ]
    state = graph.filter(is_virtual_node).select("node", *initial_cols).distinct()
    with temporary_settings(graph.sparkSession, SHARED_GENERATED_CODE):
        for iteration in range(1, iterations + 1):
            state = _propagate_scores(
                graph, state, (1 - damping) / vocab_size, vocab_size
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                state = materialize(state)

    score = (
        F.coalesce("held", F.lit(0.0))
        + state.filter(is_virtual_node).select("held").scalar()
    )
    return nodes.join(state, "node", "left").select("word", score.alias("score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the undirected ``node, other`` edges with its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node takes the ID with the
    lowest hash in its neighborhood as its label, and nodes with the same label are merged. The graph shrinks
    by a constant factor per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    node, other = F.col("node"), F.col("other")
    edges = materialize(edges.select(node, other))
    label_mappings = []
    for iteration in count():
        node_has_min_hash = F.xxhash64(node, F.lit(iteration)) <= F.xxhash64(
            other, F.lit(iteration)
        )
        candidate_labels = edges.select(
            F.when(node_has_min_hash, node).otherwise(other).alias("name"),
            F.explode(F.array(node, other)).alias("node"),
        )
        min_hash_label = F.min_by("name", F.xxhash64("name", F.lit(iteration)))
        label_mappings.append(
            materialize(
                candidate_labels.groupBy("node").agg(min_hash_label.alias("component"))
            )
        )
        edges = materialize(_contract_nodes(edges, label_mappings[-1]))
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_labels = labels.toDF("component", "final")
        labels = join_lookup(label_mapping, final_labels, ["component"], "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _build_adjacency_lists(
    bigrams: DataFrame, nodes: DataFrame, damping: float, vocab_size: int
) -> DataFrame:
    """Build the ``links`` per ``node`` and ``piece``. Each has the target ``node``, its ``pieces`` and a ``weight``."""
    sources = nodes.withColumnRenamed("word", "first_word")
    targets = nodes.select(
        F.col("word").alias("second_word"), F.struct("node", "pieces").alias("target")
    )
    pairs = bigrams.filter(F.col("second_word").isNotNull())
    bigram_edges = join_lookup(
        join_lookup(pairs, sources, ["first_word"]), targets, ["second_word"]
    ).select(
        "node",
        "pieces",
        "target",
        (damping * F.col("cnt") / F.col("outgoing")).alias("weight"),
    )
    virtual_node = [
        F.lit(_EVERYONE).cast("long").alias("node"),
        _piece_count_for_all_words(vocab_size).alias("pieces"),
    ]
    dangling_weight = F.when(F.col("outgoing") == 0, damping / vocab_size).otherwise(
        0.0
    )
    word_edges = bigram_edges.union(
        nodes.select("node", "pieces", F.struct(*virtual_node), dangling_weight)
    )
    # Every word also has the base score and propagates it along the same edges.
    virtual_edges = word_edges.groupBy("target").agg(
        *virtual_node, F.sum("weight").alias("weight")
    )
    return (
        word_edges.filter(F.col("weight") > 0)
        .unionByName(virtual_edges)
        .groupBy("node", F.pmod(F.xxhash64("target"), "pieces").alias("piece"))
        .agg(
            F.collect_list(F.struct("target.node", "target.pieces", "weight")).alias(
                "links"
            )
        )
    )


def _propagate_scores(
    graph: DataFrame, state: DataFrame, teleport_prob: float, vocab_size: int
) -> DataFrame:
    """Run one PageRank iteration. If no node is split, the output is already partitioned for the next join."""
    has_split_nodes = vocab_size > LINKS_PER_PIECE
    if has_split_nodes:
        state = state.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        )
    if vocab_size <= MAX_HASHED_SCORES * get_shuffle_partitions(graph.sparkSession):
        state = state.hint("shuffle_hash")
    teleport_score = F.when(F.col("node") == _EVERYONE, teleport_prob).otherwise(0.0)
    return (
        graph.join(state, ["node", "piece"] if has_split_nodes else "node")
        .select("held", F.inline_outer("links"))
        .groupBy("node", "pieces")
        .agg((F.sum(F.col("held") * F.col("weight")) + teleport_score).alias("held"))
    )


def _piece_count_for_all_words(vocab_size: int) -> Column:
    return F.lit(math.ceil(vocab_size / LINKS_PER_PIECE)).cast("long")


def _contract_nodes(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, dropping self-loops and duplicate edges."""
    relabeled = join_lookup(edges, label_mapping.toDF("node", "a"), ["node"])
    relabeled = join_lookup(relabeled, label_mapping.toDF("other", "b"), ["other"])
    return (
        relabeled.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("node"), F.greatest("a", "b").alias("other"))
        .distinct()
    )
