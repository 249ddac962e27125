"""Operators for grouping spelling variants, which the reports count as separate words, into families."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.counts import most_frequent_word
from lexitally.operators.graphs import connected_components
from lexitally.operators.joins import join_lookup
from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import materialize

# Words of at least this length are pre-filtered before generating deletion variants, and matched by SHA-256 digest.
LONG_WORD_THRESHOLD = 64
# The Unicode Combining Diacritical Marks block.
COMBINING_ACCENT_PATTERN = "[\u0300-\u036f]"


def spelling_families(counts: DataFrame, min_length: int = 8) -> DataFrame:
    """Group words of at least ``min_length`` code points into connected components at edit distance 1.

    Each word that has a variant is returned with its family's most frequent word (``head_word``), number
    of words (``family_size``) and total count (``family_cnt``).
    """
    words = materialize(
        counts.filter(F.length("word") >= min_length).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    members = materialize(
        words.join(
            connected_components(_build_single_edit_edges(_prune_long_words(words))),
            "node",
        )
    )
    return _add_family_stats(members.drop("node"))


def accent_variants(counts: DataFrame) -> DataFrame:
    """Group words that are equal after NFD normalization and accent removal.

    Only the composed, decomposed and unaccented forms of a word match. Ligatures, other scripts and
    other character widths remain distinct. The output schema is the same as for ``spelling_families``.
    """

    @F.arrow_udf("string")
    def strip_accents(words: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(words, "NFD"), COMBINING_ACCENT_PATTERN, ""
        )

    words, word = materialize(counts), F.col("word")
    is_ascii = F.length(word) == F.octet_length(word)
    ascii_words = words.filter(is_ascii).withColumn("component", word)
    normalized_words = materialize(
        words.filter(~is_ascii).withColumn("component", strip_accents(word))
    )
    return _add_family_stats(ascii_words.union(normalized_words))


def _add_family_stats(members: DataFrame) -> DataFrame:
    """Add per-``component`` family statistics to each word, dropping single-word components."""
    families = members.groupBy("component").agg(
        most_frequent_word().alias("head_word"),
        F.count("*").alias("family_size"),
        F.sum("cnt").alias("family_cnt"),
    )
    return join_lookup(
        members, families.filter(F.col("family_size") > 1), ["component"]
    ).drop("component")


def _build_single_edit_edges(words: DataFrame) -> DataFrame:
    """Build enough ``node, other`` edges to connect every pair of words at edit distance 1.

    Avoids pairwise comparison by generating every single-code-point deletion of each word. If a deletion
    variant is itself a word, the two differ by an insertion. Words that share a variant at the same
    position differ by a substitution, and each is linked to the one with the lowest node ID. A variant
    can come from only one word per position and code point, which bounds the window size.
    """
    word, position = F.col("word"), F.col("place")
    # Position 0 deletes nothing, so it represents the original word.
    deletion_variant = F.concat(
        F.left(word, position - 1), F.substr(word, position + 1)
    )
    match_key = F.when(
        F.length("remainder") < LONG_WORD_THRESHOLD, F.col("remainder")
    ).otherwise(F.sha2("remainder", 256))
    deletion_neighbor = F.min(F.when(position == 0, F.col("node"))).over(
        Window.partitionBy("key")
    )
    substitution_neighbor = F.min("node").over(Window.partitionBy("key", "place"))
    return (
        words.repartition(get_shuffle_partitions(words.sparkSession), "node")
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.length(word))))
        .withColumn("remainder", deletion_variant)
        .select("node", "place", match_key.alias("key"))
        .select(
            "node", F.array(deletion_neighbor, substitution_neighbor).alias("others")
        )
        .select("node", F.explode("others").alias("other"))
        .filter(F.col("node") != F.col("other"))
    )


def _prune_long_words(words: DataFrame) -> DataFrame:
    """Drop long words that cannot have a variant, since generating deletions is quadratic in word length.

    A single edit cannot change both ends of a word, so a variant must share its prefix or suffix.
    """
    length = F.length("word")
    affix_length = F.lit((LONG_WORD_THRESHOLD - 1) // 2)
    prefix_and_suffix = F.array(
        F.left("word", affix_length), F.right("word", affix_length)
    )
    affixes = words.filter(length >= LONG_WORD_THRESHOLD - 1).select(
        "node", F.posexplode(prefix_and_suffix).alias("side", "end")
    )
    shared_affixes = affixes.groupBy("side", "end").count().filter(F.col("count") > 1)
    candidates = affixes.join(shared_affixes, ["side", "end"], "left_semi")
    long_words = words.filter(length >= LONG_WORD_THRESHOLD).join(
        candidates, "node", "left_semi"
    )
    return words.filter(length < LONG_WORD_THRESHOLD).unionByName(long_words)
