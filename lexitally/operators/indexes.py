"""Build an inverted index for search and a term-document matrix for numerical tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.counts import merge_counts
from lexitally.operators.joins import join_lookup
from lexitally.operators.ranking import rank_words
from lexitally.operators.tokens import deduplicate_lines, extract_words
from lexitally.rules import TokenRules


def build_line_postings(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Build postings per word and file ``block``, with ``cnt`` and the sorted ``offsets`` of matching lines.

    Grouping by block bounds the size of each offset list. Duplicate deliveries of a line are counted once.
    """
    return (
        extract_words(deduplicate_lines(lines), rules)
        .groupBy("word", "file_name", "folder", "block")
        .agg(
            F.count("*").alias("cnt"),
            F.sort_array(F.collect_set("byte_offset")).alias("offsets"),
        )
    )


def merge_postings(postings: DataFrame) -> DataFrame:
    """Merge block-level postings into one row per word and file. For very large files, keep them unmerged."""
    file_key = ["file_name", "folder"]
    multi_block_files = postings.filter(F.col("block") != 0).select(file_key).distinct()
    merged = (
        join_lookup(postings, multi_block_files, file_key, "left_semi")
        .groupBy("word", *file_key)
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sort_array(F.flatten(F.collect_list("offsets"))).alias("offsets"),
        )
    )
    return merged.unionByName(
        join_lookup(postings, multi_block_files, file_key, "left_anti").drop("block")
    )


def assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign consecutive zero-based IDs in frequency order, returning ``word_id, word, cnt``."""
    return rank_words(merge_counts(counts)).select(
        (F.col("rank") - 1).alias("word_id"), "word", "cnt"
    )


def build_document_vectors(file_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a sparse vector of ascending ``word_ids`` and their ``counts`` for each file with a vocabulary word."""
    entries = join_lookup(file_counts, vocabulary.select("word", "word_id"), ["word"])
    return (
        entries.groupBy("file_name")
        .agg(F.sort_array(F.collect_list(F.struct("word_id", "cnt"))).alias("cells"))
        .select(
            "file_name",
            F.col("cells.word_id").alias("word_ids"),
            F.col("cells.cnt").alias("counts"),
        )
    )
