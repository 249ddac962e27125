"""Keyword search over saved per-file counts, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs.output_folder import COUNTS, read_summary, write_summary
from lexitally.operators.counts import count_words_by_document
from lexitally.operators.joins import join_lookup
from lexitally.operators.keywords import SCORE_DECIMALS
from lexitally.operators.ranking import REPORT_LENGTH, top_k_per_group
from lexitally.operators.tokens import extract_words
from lexitally.rules import TokenRules
from lexitally.sources import filesystem
from lexitally.sources.buckets import estimate_num_buckets
from lexitally.sources.index_files import read_index, write_index
from lexitally.sources.scratch import materialize, save_table, scratch_scope

# Standard BM25 defaults: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

_LENGTHS = "lengths"


def save_search_index(lines: DataFrame, rules: TokenRules, output: str) -> None:
    """Write per-file word counts, bucketed by word, and document lengths to a new folder."""
    spark = lines.sparkSession
    filesystem.require_path_absent(spark, output)
    with scratch_scope(spark):
        counts = materialize(count_words_by_document(lines, rules))
        write_index(counts, f"{output}/{COUNTS}", estimate_num_buckets(counts))
        lengths = save_table(
            counts.groupBy("file_name").agg(F.sum("cnt").alias("length")),
            f"{output}/{_LENGTHS}",
        )
    corpus_stats = lengths.agg(
        F.count("*").alias("files"), F.avg("length").alias("mean_length")
    ).first()
    write_summary(spark, output, corpus_stats.asDict())


def search_files(
    spark: SparkSession,
    index_path: str,
    queries: Sequence[str],
    rules: TokenRules,
    k: int = REPORT_LENGTH,
) -> DataFrame:
    """Return the top ``k`` files matching any term of each query, as ``request, rank, file_name, score``.

    ``rules`` should match those used to build the index. Only the buckets of the query terms are read.
    """
    queries_df = spark.createDataFrame(
        pa.table({"request": pa.array(queries, pa.string())})
    )
    terms = (
        extract_words(queries_df.withColumn("text", F.col("request")), rules)
        .distinct()
        .toArrow()
    )
    words = set(terms["word"].to_pylist())
    postings = read_index(spark, f"{index_path}/{COUNTS}", words).select(
        "word", "file_name", "cnt"
    )
    doc_freqs = postings.groupBy("word").agg(F.count("*").alias("files"))
    # Small enough to broadcast: one row per query and term.
    weights = F.broadcast(doc_freqs.join(spark.createDataFrame(terms), "word"))

    corpus_stats = read_summary(spark, index_path)
    term_freq = F.col("cnt")
    doc_freq = F.col("files")
    idf = F.log(1 + (corpus_stats["files"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - BM25_B + BM25_B * F.col("length") / corpus_stats["mean_length"]
    score = idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)
    matches = join_lookup(
        postings, spark.read.parquet(f"{index_path}/{_LENGTHS}"), ["file_name"]
    ).join(weights, "word")
    scores = matches.groupBy("request", "file_name").agg(F.sum(score).alias("score"))
    return top_k_per_group(
        scores,
        [F.round("score", SCORE_DECIMALS).desc(), F.asc("file_name")],
        k,
        by=["request"],
    )
