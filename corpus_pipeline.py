"""Pipeline that turns raw documents into training batches: filter, deduplicate, mask PII, and pack.

Each stage takes ``(spark, docs, sf_dir)``, fits any model it needs on its input documents, and returns
the retained documents. ``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables.

Text is never truncated. Null text is evaluated as empty text and is never modified. Rows with a null id
are filtered, masked and packed as usual, but are never treated as duplicates. Identical rows get the same
filter result and are collapsed during near-duplicate removal. Nulls in other columns, and extra columns
of any name, pass through all stages but the last. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm import (
    jaccard_join,
    packing,
    quality_classifier,
    sanitisation,
    toxicity,
)
from lexitally.llm.frames import repartition_if_small, write_table
from lexitally.llm.queries import (
    GOOD_FROM,
    QUALITY_FOLD,
    TOXIC_FROM,
    TOXICITY_FOLD,
    read_table,
    read_training_labels,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the weakly supervised classifier flags as toxic. Null or empty text has no toxicity signal."""
    docs = repartition_if_small(docs)
    model = toxicity.train_toxicity_model(
        docs, read_training_labels(spark, sf_dir, TOXICITY_FOLD)
    )
    return toxicity.drop_toxic(docs, model, TOXIC_FROM)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the subword quality classifier. Keep all documents if none are labelled."""
    docs = repartition_if_small(docs)
    model = quality_classifier.train_quality_classifier(
        docs, read_training_labels(spark, sf_dir, QUALITY_FOLD)
    )
    return quality_classifier.drop_low_quality(docs, model, GOOD_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts without words are not clustered."""
    return jaccard_join.drop_near_duplicates(repartition_if_small(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that disclose them, and update ``n_chars``. No rows are dropped."""
    return sanitisation.mask_texts(repartition_if_small(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence, with its text and batch position. Texts without words are excluded."""
    return packing.pack_batches(packing.split_texts(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs
