"""N-grams, collocations and co-occurrence counts. Word distances ignore filtered-out tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.keys import hash_bucket
from lexitally.functions.sequences import word_pairs_at_distance, word_windows
from lexitally.functions.text import prevent_filter_pushdown
from lexitally.operators.joins import join_lookup
from lexitally.operators.pair_counts import count_pairs
from lexitally.operators.ranking import REPORT_LENGTH, top_k_per_group
from lexitally.operators.tokens import LINE_BLOCK_BITS, LINE_KEY, word_sequences
from lexitally.rules import TokenRules
from lexitally.session import estimate_num_partitions
from lexitally.sources.scratch import materialize

# A section of a file is 2**16 consecutive blocks of lines.
SECTION_BITS = 16
# Number of hash buckets for phrase totals, a few times smaller than the word count of a small task.
# Bounds task memory and broadcast size regardless of corpus size.
PHRASE_BUCKETS = 2**18
# Buckets counted in the first pass per top-k rank. Setting this too low only costs one extra pass.
BUCKETS_PER_RANK = 10
# Placeholder for the trimmed middle of a segment. It is a token delimiter, so no word contains it.
_GAP = "\t"


def count_phrases(
    lines: DataFrame,
    rules: TokenRules,
    lengths: Sequence[int] = (2, 3),
    top: int | None = None,
) -> DataFrame:
    """Count n-grams, including those that span lines within a file, returning ``n, phrase, cnt``.

    Files are processed hierarchically rather than collected whole. Lines are concatenated into blocks,
    which yield their internal phrases. Only the first and last ``n - 1`` words of each block are merged
    into sections, and the ends of sections into files, to find the phrases that cross boundaries.
    Duplicate deliveries of a line are counted once.

    If ``top`` is set, phrases that are provably rarer than the ``top`` most frequent of their length
    are pruned before the shuffle. All others, including ties, have exact counts.
    """
    lengths = sorted(set(lengths))
    sequences = word_sequences(
        lines.select(*LINE_KEY, "text"), rules
    ).withColumnRenamed("byte_offset", "place")
    blocks = _concat_segments(sequences, F.shiftright("place", LINE_BLOCK_BITS))
    if top is None:
        return _aggregate_phrase_counts(_extract_phrases(blocks, lengths))
    return _count_top_k_candidates(
        _extract_phrases(materialize(blocks), lengths), lengths, top
    )


def top_phrases(phrase_counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return the ``k`` most frequent phrases of each length, with ``rank``."""
    return top_k_per_group(phrase_counts, [F.desc("cnt"), F.asc("phrase")], k, by=["n"])


def count_bigrams(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Count ``first_word, second_word`` bigrams within lines. ``second_word`` is null after a line's last word."""
    pairs = word_sequences(lines.select("text"), rules).select(
        F.inline(word_pairs_at_distance(F.col("words")))
    )
    return pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))


def collocations(bigram_counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams seen at least ``min_count`` times, with their pointwise mutual information (``pmi``) in bits."""
    bigrams = materialize(bigram_counts.filter(F.col("second_word").isNotNull()))
    total = bigrams.agg(F.sum("cnt")).scalar()
    first_totals = bigrams.groupBy("first_word").agg(F.sum("cnt").alias("starts"))
    second_totals = bigrams.groupBy("second_word").agg(F.sum("cnt").alias("ends"))
    frequent = bigrams.filter(F.col("cnt") >= min_count)
    pmi = F.log2(
        F.col("cnt").cast("double")
        * total
        / (F.col("starts").cast("double") * F.col("ends"))
    )
    return join_lookup(
        join_lookup(frequent, first_totals, ["first_word"]),
        second_totals,
        ["second_word"],
    ).select("first_word", "second_word", "cnt", pmi.alias("pmi"))


def word_cooccurrence(
    lines: DataFrame, rules: TokenRules, window: int = 5, min_count: int = 2
) -> DataFrame:
    """Count how often, and in how many ``files``, two words occur at most ``window`` positions apart in a line."""
    sequences = word_sequences(
        lines.select(F.col("file_name").cast("string"), "text"), rules
    )
    return count_pairs(sequences, window, min_count, estimate_num_partitions(lines))


def _extract_phrases(blocks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return one ``n, phrase`` row per occurrence, both within blocks and across block boundaries."""
    by_length = blocks.withColumn("n", F.explode(F.lit(lengths)))
    sections = _concat_segments(
        _trim_to_boundaries(by_length), F.shiftright("place", SECTION_BITS)
    )
    files = _concat_segments(_trim_to_boundaries(sections), F.lit(0).cast("long"))
    boundaries = sections.unionByName(files).select(
        "words", F.array("n").alias("lengths")
    )
    return (
        blocks.select("words", F.lit(lengths).alias("lengths"))
        .unionByName(boundaries)
        .select("lengths", F.inline(word_windows(F.col("words"), max(lengths))))
        .withColumn("n", F.explode("lengths"))
        .select(
            "n",
            prevent_filter_pushdown(F.coalesce(*map(_phrase_of_length, lengths))).alias(
                "phrase"
            ),
        )
        .filter(~F.col("phrase").contains(_GAP))
    )


def _aggregate_phrase_counts(phrases: DataFrame) -> DataFrame:
    return phrases.groupBy(F.col("n").cast("long").alias("n"), "phrase").agg(
        F.count("*").alias("cnt")
    )


def _count_top_k_candidates(
    phrases: DataFrame, lengths: Sequence[int], k: int
) -> DataFrame:
    """Count every phrase that may be among the ``k`` most frequent of its length.

    A hash bucket's total is an upper bound on the count of any phrase in it. The largest buckets are
    counted first, and the rest only if their total reaches the ``k``-th highest count found so far.
    """
    phrases = phrases.withColumn("bucket", hash_bucket(F.col("phrase"), PHRASE_BUCKETS))
    join_keys = ["n", "bucket"]

    def count_in_buckets(buckets: DataFrame) -> DataFrame:
        return _aggregate_phrase_counts(
            phrases.join(F.broadcast(buckets), join_keys, "semi")
        )

    totals = materialize(_bucket_totals(phrases, lengths))
    top_buckets = materialize(
        top_k_per_group(
            totals, [F.desc("total"), F.asc("bucket")], BUCKETS_PER_RANK * k, by=["n"]
        )
    )
    initial_counts = materialize(count_in_buckets(top_buckets))
    cutoffs = (
        top_phrases(initial_counts, k)
        .filter(F.col("rank") == k)
        .select("n", F.col("cnt").alias("cutoff"))
    )
    other_buckets = totals.join(F.broadcast(top_buckets), join_keys, "anti").join(
        F.broadcast(cutoffs), "n", "left"
    )
    candidates = materialize(
        other_buckets.filter(
            F.col("cutoff").isNull() | (F.col("total") >= F.col("cutoff"))
        )
    )
    return (
        initial_counts
        if candidates.isEmpty()
        else initial_counts.unionByName(count_in_buckets(candidates))
    )


def _bucket_totals(phrases: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Count occurrences per bucket, returning ``bucket, n, total``. All lengths share one row in the shuffle."""
    totals = [F.count_if(F.col("n") == length).alias(str(length)) for length in lengths]
    by_length = (
        phrases.groupBy("bucket").agg(*totals).unpivot("bucket", None, "n", "total")
    )
    return by_length.withColumn("n", F.col("n").cast("int")).filter(F.col("total") > 0)


def _concat_segments(segments: DataFrame, parent_id: Column) -> DataFrame:
    """Concatenate the distinct segments of a file that share a ``parent_id``, ordered by ``place``."""
    group_keys = [name for name in segments.columns if name not in ("place", "words")]
    sorted_segments = F.sort_array(
        F.collect_set(F.struct("place", F.array_join("words", " ").alias("text")))
    )
    return segments.groupBy(*group_keys, parent_id.alias("place")).agg(
        F.split(F.array_join(sorted_segments["text"], " "), " ").alias("words")
    )


def _phrase_of_length(length: int) -> Column:
    """Join a window's first ``length`` words with spaces. Null if ``n != length`` or there are too few words."""
    words = [F.col(f"word_{index}") for index in range(length)]
    return F.when(
        (F.col("n") == length) & words[-1].isNotNull(), F.concat_ws(" ", *words)
    )


def _trim_to_boundaries(segments: DataFrame) -> DataFrame:
    """Replace the middle of each segment with ``_GAP``, so any remaining complete phrase must span segments."""
    words = F.col("words")
    boundary_size = F.col("n") - 1
    head = F.slice(words, 1, boundary_size)
    tail = F.slice(words, F.size(words) - boundary_size + 1, boundary_size)
    trimmed = F.concat(head, F.array(F.lit(_GAP)), tail)
    return segments.withColumn(
        "words", F.when(F.size(words) > boundary_size, trimmed).otherwise(words)
    )
