"""Approximate queries based on sampling and sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators import sketches
from lexitally.operators.catalog import words_by_label
from lexitally.operators.counts import count_words
from lexitally.operators.tokens import extract_words
from lexitally.sources.scratch import output_or_scratch, save_table
from lexitally.sources.tables import Tables


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus top 100 in bounded memory, with count errors within 0.01% of the total tokens."""
    tables = Tables(spark, data_dir)
    return sketches.approx_top_words(extract_words(tables.lines(), tables.rules()))


def sampled_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the corpus top 100 from a 10% random sample of the lines."""
    tables = Tables(spark, data_dir)
    return sketches.sampled_top_words(tables.read("corpus_lines"), tables.rules())


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct words per folder and overall from one saved sketch per folder."""
    tables = Tables(spark, data_dir)
    folder_sketches = sketches.vocabulary_sketches(
        extract_words(tables.lines(), tables.rules()), "folder"
    )
    return sketches.estimate_vocabulary_sizes(
        save_table(folder_sketches, output_or_scratch(spark, output)), "folder"
    )


def approx_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate corpus counts for the words in ``saved_word_counts`` from a saved count-min sketch."""
    tables = Tables(spark, data_dir)
    sketch = sketches.count_min_sketch(extract_words(tables.lines(), tables.rules()))
    query_words = tables.read("saved_word_counts").filter(F.col("word") != "")
    return sketches.estimate_counts(
        save_table(sketch, output_or_scratch(spark, output)), query_words
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word count percentiles per folder, for choosing frequency cutoffs."""
    tables = Tables(spark, data_dir)
    return sketches.approx_count_quantiles(
        count_words(tables.lines(), tables.rules(), by=["folder"]), "folder"
    )


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise vocabulary overlap between authors from one sketch per author."""
    tables = Tables(spark, data_dir)
    vocabularies = words_by_label(
        tables.lines(), tables.labels(), tables.rules(), by=["author"]
    )
    return sketches.approx_vocabulary_overlap(vocabularies, "author")
