"""Models fitted to the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs.output_folder import write_summary
from lexitally.models import (
    authorship,
    clustering,
    genres,
    similarity,
    topics,
    word_search,
    word_vectors,
)
from lexitally.operators import counts
from lexitally.plans.counts import count_words_by_document
from lexitally.sources.scratch import output_or_scratch, save_table
from lexitally.sources.tables import Tables


def similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's five nearest neighbours by word usage."""
    return similarity.similar_files(count_words_by_document(spark, data_dir)).neighbours


def cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files into eight clusters by their usage of the corpus's 100 most frequent words."""
    return clustering.cluster_files(count_words_by_document(spark, data_dir))


def genre_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each file's genre, and save the predictions with the accuracy on held-out files."""
    output = output_or_scratch(spark, output)
    classified = genres.classify_genres(
        count_words_by_document(spark, data_dir), Tables(spark, data_dir).labels()
    )
    predictions = save_table(classified, f"{output}/predictions")
    write_summary(spark, output, genres.held_out_accuracy(predictions))
    return predictions


def attribute_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the author of each anonymous file from its usage of the 100 most frequent tokens."""
    tables = Tables(spark, data_dir)
    token_counts = counts.count_words_by_document(
        tables.lines(), tables.pattern_rules().unfiltered()
    )
    return authorship.attribute_authors(token_counts, tables.labels())


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top words and each file's topic distribution as ``kind, topic, item, rank, weight``.

    In rows of kind 'word' the item is a word, ranked within its topic. In rows of kind 'file' it is
    a file name, and the rank orders that file's topics.
    """
    model = topics.fit_topics(count_words_by_document(spark, data_dir))
    topic_words = model.topic_words.withColumns(
        {"kind": F.lit("word"), "item": F.col("word")}
    )
    file_topics = model.file_topics.withColumns(
        {"kind": F.lit("file"), "item": F.col("file_name")}
    )
    columns = ["kind", "topic", "item", "rank", "weight"]
    return topic_words.select(columns).unionByName(file_topics.select(columns))


def word_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each word's ten nearest neighbours by context similarity."""
    tables = Tables(spark, data_dir)
    return word_search.nearest_words(
        word_vectors.learn_word_vectors(tables.lines(), tables.rules())
    )
