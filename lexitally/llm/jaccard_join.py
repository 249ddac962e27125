"""Exact Jaccard self-join on word shingles, using multiple prefix filtering (Rong et al., 2013).

When all sets are sorted by the same global ordering, any two that meet the threshold must share a
shingle in their short prefixes, regardless of the ordering. Candidate pairs are generated from the
prefixes under ascending document frequency. Candidates must also share a prefix shingle under each
of several independent hash orderings. Only pairs that pass every filter are verified on their full sets.

Text is tokenised on ASCII whitespace, with A to Z lowercased. Shingles are compared as 64-bit hashes.
A text shorter than the shingle width yields one shingle. Null or blank texts yield none and never match;
rows with a null id never match either. Rows with the same id are treated as one document, which can match
on any of its texts. Ids must be integers. The threshold is inclusive, long texts are not truncated,
empty input gives empty output, and other columns are ignored regardless of their names.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.arrays import mix_hash, iter_row_slices
from lexitally.llm.components import connected_components
from lexitally.llm.frames import broadcast_if_small, is_broadcastable, write_table
from lexitally.llm.shingles import count_shared_shingles, shingle_sets
from lexitally.operators.joins import join_lookup

# Each prefix shingle's posting list is salted into buckets of about this many sets for the candidate join.
SETS_PER_PIECE = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if their ``width``-word shingle sets meet ``threshold``. ``orders`` only affects performance."""

    width: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"need width >= 1, orders >= 2 and 0 < threshold <= 1, got {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, part: Column, whole: Column) -> Column:
        """Return whether ``part / whole`` is at or above the threshold."""
        return (
            part.cast("long") * self.ratio.denominator >= whole * self.ratio.numerator
        )


def jaccard_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    The result is exact, but large near-duplicate clusters only take linear work: each set is first
    compared with one hub per prefix shingle, and then only with sets it is not yet connected to.
    """
    sizes, membership, sets = _build_distinct_sets(docs, similarity, id_col, text_col)
    postings = _build_prefix_postings(sets, similarity)

    hub_candidates = postings.filter(_is_candidate_pair(F.col("hub"), F.col("set")))
    hub_pairs = write_table(_ordered_pairs(hub_candidates, "hub", "set"))
    hub_components = connected_components(
        _verify(hub_pairs, sets, similarity).select("id_a", "id_b")
    )
    remaining_pairs = _find_candidate_pairs(postings, hub_components).join(
        hub_pairs, ["key_a", "key_b"], "left_anti"
    )
    cross_component_edges = _verify(
        write_table(remaining_pairs), sets, similarity
    ).select("id_a", "id_b")

    components = connected_components(
        hub_components.union(cross_component_edges).union(membership)
    )
    return sizes.join(components, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def jaccard_pairs(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of representatives (``id_a, id_b, jaccard``) and an ``id, representative`` mapping.

    Documents with identical sets are represented by their smallest id, and the mapping lists the other
    ids. A cluster of n distinct near-duplicates has O(n^2) pairs; ``jaccard_components`` avoids that cost.
    """
    _, membership, sets = _build_distinct_sets(docs, similarity, id_col, text_col)
    empty_components = membership.toDF("id", "component").limit(0)
    candidates = write_table(
        _find_candidate_pairs(
            _build_prefix_postings(sets, similarity), empty_components
        )
    )
    duplicates = membership.filter(F.col("id") != F.col("representative")).distinct()
    return (
        _verify(candidates, sets, similarity).filter(F.col("id_a") != F.col("id_b")),
        duplicates,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, plus all rows with a null id.

    If several rows share the smallest id, keep one whose text sorts last.
    """
    components = jaccard_components(
        docs, similarity, id_col=id_col, text_col=text_col
    ).toDF("id", "size", "component")
    id_counts = components.dropna(subset="id").groupBy("id", "component").count()
    is_canonical = F.col("id") == F.col("component")
    # Most documents have no duplicates and pass through unchanged, so only the remaining ids are looked up.
    duplicate_ids = write_table(
        id_counts.filter(~is_canonical | (F.col("count") > 1)).select(
            "id", is_canonical.alias("leads")
        )
    )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    passthrough_rows = rows.join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    ).select("row.*")
    repeated_canonical_ids = write_table(duplicate_ids.filter("leads"))
    if repeated_canonical_ids.isEmpty():
        return passthrough_rows
    tied_rows = rows.join(broadcast_if_small(repeated_canonical_ids), "id", "left_semi")
    deduplicated_rows = tied_rows.groupBy("id").agg(
        F.max_by("row", F.struct("text")).alias("row")
    )
    return passthrough_rows.union(deduplicated_rows.select("row.*"))


def _build_distinct_sets(
    docs: DataFrame, similarity: SimilaritySettings, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ``id, size`` for all rows, plus ``id, representative`` and the distinct sets for candidate rows.

    Shingles unique to one row sort first by document frequency. A set whose prefix contains only
    such shingles cannot match, so it is never materialised.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    sizes, shared_counts = count_shared_shingles(texts, similarity.width)
    candidate_ids = write_table(
        shared_counts.filter(similarity.reached(F.col("shared"), F.col("size"))).select(
            "id"
        )
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"]):
                yield _compute_sets_and_prefixes(batch[row_slice], similarity)

    shingled = texts.join(
        broadcast_if_small(candidate_ids), "id", "left_semi"
    ).mapInArrow(
        shingle_batches,
        "id long, size long, digest binary, shingles array<long>, prefixes array<array<int>>",
    )
    sets = write_table(
        shingled.filter(F.col("size") > 0).withColumn(
            "key", F.monotonically_increasing_id()
        )
    )
    agg_exprs = F.min("id").alias("representative"), F.min_by("key", "id").alias("key")
    representatives = write_table(sets.groupBy("digest").agg(*agg_exprs))
    membership = join_lookup(
        sets.select("digest", "id"), representatives.drop("key"), ["digest"]
    ).drop("digest")
    distinct_sets = sets.drop("digest").join(
        broadcast_if_small(representatives.select("key")), "key", "left_semi"
    )
    return sizes, membership, write_table(distinct_sets)


def _compute_sets_and_prefixes(
    batch: pa.RecordBatch, similarity: SimilaritySettings
) -> pa.RecordBatch:
    """Compute each text's shingle set and its prefix per hash ordering, truncating prefix hashes to 32 bits."""
    sets = shingle_sets(batch["text"], similarity.width)
    salts = mix_hash(np.arange(1, similarity.orders))
    ratio = similarity.ratio

    def compute_prefixes(shingles: np.ndarray) -> list[np.ndarray]:
        prefix_length = len(shingles) - math.ceil(ratio * len(shingles)) + 1
        return list(
            np.sort(mix_hash(shingles ^ salts[:, None]))[:, :prefix_length].astype(
                np.int32
            )
        )

    return pa.record_batch(
        {
            "id": batch["id"],
            "size": [len(shingles) for shingles in sets],
            "digest": [
                hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                for shingles in sets
            ],
            "shingles": pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            ),
            "prefixes": pa.array(
                [compute_prefixes(shingles) for shingles in sets],
                pa.list_(pa.list_(pa.int32())),
            ),
        }
    )


def _build_prefix_postings(
    sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build an inverted index of the rarest-first prefixes, with columns ``shingle, set, hub, pieces``.

    Positional filter: the overlap of two sets is at most the suffix length from their first shared
    shingle. This gives ``reach``, the maximum size of a matching set. A shingle's hub is the set
    with the fewest rarer shingles, which among near-duplicates is the one closest to the original.
    """
    tokens = sets.select("key", "id", "size", F.explode("shingles").alias("shingle"))
    frequencies = write_table(
        tokens.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    suffix_window = Window.partitionBy("key").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    ranked = join_lookup(tokens, frequencies, ["shingle"]).withColumn(
        "left", F.row_number().over(suffix_window)
    )
    numerator = similarity.ratio.numerator
    denominator = similarity.ratio.denominator
    max_match_size = F.expr(
        f"bigint(left) * {numerator + denominator} div {numerator} - size"
    )
    posting = F.struct(
        (F.col("size") - F.col("left")).alias("rarer"),
        "id",
        "key",
        "size",
        max_match_size.alias("reach"),
    )
    prefixes = ranked.filter(similarity.reached(F.col("left"), F.col("size")))
    prefixes = write_table(prefixes.select("shingle", posting.alias("set")))

    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("sets"),
        F.min("set").alias("hub"),
        F.min("set.size").alias("least_size"),
        F.max("set.reach").alias("greatest_reach"),
    )
    can_match = (F.col("least_size") <= F.col("set.reach")) & (
        F.col("set.size") <= F.col("greatest_reach")
    )
    postings = join_lookup(
        prefixes, write_table(shingle_stats.filter(F.col("sets") > 1)), ["shingle"]
    ).filter(can_match)
    return write_table(
        postings.select(
            "shingle",
            "set",
            "hub",
            F.ceil(F.col("sets") / SETS_PER_PIECE).alias("pieces"),
        )
    )


def _find_candidate_pairs(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Find pairs that share a prefix shingle, pass the positional filter and belong to different components.

    Every such pair has a set outside the component of the shingle's hub, so only those sets probe the index.
    """

    def with_component(rows: DataFrame, set_col: str) -> DataFrame:
        labels = broadcast_if_small(components.toDF("member", "label"))
        labelled = rows.join(labels, F.col(f"{set_col}.id") == F.col("member"), "left")
        return labelled.select(
            *rows.columns,
            F.coalesce("label", f"{set_col}.id").alias(f"{set_col}_component"),
        )

    labelled = with_component(with_component(postings, "set"), "hub")
    probes = labelled.filter(F.col("set_component") != F.col("hub_component")).select(
        "shingle",
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"),
        F.col("set").alias("probe"),
        F.col("set_component").alias("probe_component"),
    )
    joined = probes.join(
        labelled.withColumn("piece", F.pmod(F.xxhash64("set.key"), "pieces")),
        ["shingle", "piece"],
    )
    is_cross_component = F.col("probe_component") != F.col("set_component")
    return _ordered_pairs(
        joined.filter(
            is_cross_component & _is_candidate_pair(F.col("probe"), F.col("set"))
        ),
        "probe",
        "set",
    )


def _is_candidate_pair(left: Column, right: Column) -> Column:
    return (
        (left["key"] != right["key"])
        & (left["size"] <= right["reach"])
        & (right["size"] <= left["reach"])
    )


def _ordered_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    keys = f"{left_col}.key", f"{right_col}.key"
    return rows.select(
        F.least(*keys).alias("key_a"), F.greatest(*keys).alias("key_b")
    ).distinct()


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``id_a, id_b, jaccard`` for candidates that pass the hash prefix filters and the exact Jaccard check."""

    def get_sets_for_side(side: str) -> DataFrame:
        """Prefilter the sets if the pairs are broadcastable; otherwise shuffle all so skewed hub joins can be split."""
        required_keys = F.broadcast(pairs.select(F.col(f"key_{side}").alias("key")))
        return (
            sets.join(required_keys, "key", "left_semi")
            if is_broadcastable(pairs)
            else sets
        )

    def join_set_columns(rows: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            aliased_cols = [
                F.col(name).alias(f"{name}_{side}") for name in ("key", *columns)
            ]
            rows = rows.join(
                get_sets_for_side(side).select(*aliased_cols), f"key_{side}"
            )
        return rows

    overlaps = F.zip_with(
        "prefixes_a", "prefixes_b", lambda a, b: F.arrays_overlap(a, b)
    )
    filtered_pairs = (
        join_set_columns(pairs, "prefixes")
        .filter(F.array_min(overlaps))
        .select("key_a", "key_b")
    )
    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b"))
    pair_stats = write_table(
        join_set_columns(filtered_pairs, "id", "size", "shingles").select(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
            intersection_size.alias("common"),
            (F.col("size_a") + F.col("size_b")).alias("sizes"),
        )
    )
    union_size = F.col("sizes") - F.col("common")
    matches = pair_stats.filter(similarity.reached(F.col("common"), union_size))
    return matches.select(
        "id_a", "id_b", (F.col("common") / union_size).alias("jaccard")
    )
