"""Predict genres with multinomial naive Bayes.

The model is a count table that is joined to the per-file counts, so it covers the whole vocabulary
regardless of size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.counts import merge_counts
from lexitally.operators.joins import join_in_blocks, join_lookup
from lexitally.sources.scratch import materialize

# A labelled file is held out for testing if the hex MD5 of its name starts with one of these.
TEST_DIGITS = ("0", "1", "2")


def classify_genres(file_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each file's catalogued ``genre``, its ``role`` and the ``predicted`` genre.

    The role is 'train', 'test' or 'unlabelled'. The model is fitted on the training files only; if there
    are none, all predictions are null.
    """
    counts = materialize(file_counts)
    file_names = counts.select("file_name").distinct()
    files = materialize(
        file_names.join(
            labels.select("file_name", "genre"), "file_name", "left"
        ).withColumn("role", _assign_split())
    )
    train = files.filter(F.col("role") == "train").select("file_name", "genre")
    model = materialize(
        merge_counts(join_lookup(counts, train, ["file_name"]), by=["genre"])
    )
    return files.join(_predict(files, counts, model, train), "file_name", "left")


def held_out_accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of ``test_files`` and the prediction ``accuracy`` on them."""
    is_correct = F.col("genre").eqNullSafe(F.col("predicted")).cast("double")
    test_set = predictions.filter(F.col("role") == "test")
    return (
        test_set.agg(
            F.count("*").alias("test_files"), F.avg(is_correct).alias("accuracy")
        )
        .first()
        .asDict()
    )


def _assign_split() -> Column:
    is_held_out = F.substring(F.md5("file_name"), 1, 1).isin(*TEST_DIGITS)
    return (
        F.when(F.col("genre").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _predict(
    files: DataFrame, counts: DataFrame, model: DataFrame, train: DataFrame
) -> DataFrame:
    """Return the genre with the highest log posterior for each file, using add-one smoothing.

    ln P(word | genre) is ln(count + 1) - ln(genre total + vocabulary size). The first term is 0 for
    a word unseen in the genre, so only the model's rows are joined. The second is the same for
    every in-vocabulary word, so it is applied once per file.
    """
    weights = model.select("word", "genre", F.log1p("cnt").alias("weight"))
    word_scores = join_lookup(counts, weights, ["word"]).select(
        "file_name", "genre", (F.col("cnt") * F.col("weight")).alias("score")
    )

    vocabulary = model.select("word").distinct()
    smoothed_total = F.sum("cnt") + vocabulary.count()
    genre_stats = materialize(
        model.groupBy("genre")
        .agg(F.log(smoothed_total).alias("word_cost"))
        .join(train.groupBy("genre").agg(F.log(F.count("*")).alias("prior")), "genre")
    )
    in_vocab_counts = (
        join_lookup(counts, vocabulary, ["word"])
        .groupBy("file_name")
        .agg(F.sum("cnt").alias("known"))
    )
    file_lengths = (
        files.select("file_name")
        .join(in_vocab_counts, "file_name", "left")
        .fillna({"known": 0})
    )
    base_scores = (
        join_in_blocks(file_lengths, genre_stats, "genre")
        .select("file_name", "known", F.inline("block"))
        .select(
            "file_name",
            "genre",
            (F.col("prior") - F.col("known") * F.col("word_cost")).alias("score"),
        )
    )
    return (
        word_scores.unionByName(base_scores)
        .groupBy("file_name", "genre")
        .agg((-F.sum("score")).alias("cost"))
        .groupBy("file_name")
        .agg(F.min(F.struct("cost", "genre"))["genre"].alias("predicted"))
    )
