"""Word counts and rankings of the corpus, with all filters applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators import counts, ranking
from lexitally.operators.statistics import frequency_list
from lexitally.operators.tokens import explode_lines
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    LINE_ENDING_PATTERN,
    ranked,
    build_word_ctes,
)
from lexitally.sources.scratch import output_or_scratch, save_table
from lexitally.sources.tables import Tables


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    tables = Tables(spark, data_dir)
    return counts.count_words(tables.lines(), tables.rules())


COUNT_WORDS_SQL = f"WITH {CORPUS_CTES} SELECT * FROM counts"


def count_words_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per file. Files with the same name in different folders are treated as one."""
    tables = Tables(spark, data_dir)
    return counts.count_words_by_document(tables.lines(), tables.rules())


COUNT_WORDS_BY_DOCUMENT_SQL = f"WITH {CORPUS_CTES} SELECT * FROM file_counts"


def union_corpora(
    spark: SparkSession, data_dir: str, repeated_folder: str = "annex"
) -> DataFrame:
    """Count words over the union of the corpus, a second copy of ``repeated_folder``, and the documents."""
    tables = Tables(spark, data_dir)
    lines = tables.lines()
    corpora = [
        lines,
        lines.filter(F.col("folder") == repeated_folder),
        explode_lines(tables.documents()),
    ]
    return counts.count_words_across_corpora(corpora, tables.rules())


UNION_CORPORA_SQL = f"""
WITH bag AS (
    SELECT 0 AS input_no, text FROM corpus_lines
    UNION ALL SELECT 1, text FROM corpus_lines WHERE folder = 'annex'
    UNION ALL SELECT 2, unnest(regexp_split_to_array(text, {LINE_ENDING_PATTERN})) FROM documents
), {build_word_ctes("bag")}
SELECT word, count(*) AS cnt, count(DISTINCT input_no) AS inputs FROM words GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in the corpus."""
    return ranking.top_words(count_words(spark, data_dir))


TOP_WORDS_SQL = f"WITH {CORPUS_CTES} SELECT rank, word, cnt FROM {ranked('counts')}"


def top_words_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in each file."""
    return ranking.top_words_by_document(count_words_by_document(spark, data_dir))


TOP_WORDS_BY_DOCUMENT_SQL = f"""
WITH {CORPUS_CTES} SELECT file_name, rank, word, cnt FROM {ranked("file_counts", "file_name")}
"""


def rank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every word in the corpus by frequency."""
    return ranking.rank_words(count_words(spark, data_dir))


RANK_WORDS_SQL = (
    f"WITH {CORPUS_CTES} SELECT rank, word, cnt FROM {ranked('counts', k=None)}"
)


def rank_words_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full word ranking of each file, with relative frequencies."""
    return ranking.rank_words_by_document(count_words_by_document(spark, data_dir))


RANK_WORDS_BY_DOCUMENT_SQL = f"""
WITH {CORPUS_CTES}
SELECT file_name, rank, word, cnt, cnt / sum(cnt) OVER (PARTITION BY file_name) AS share
FROM {ranked("file_counts", "file_name", k=None)}
"""


def sort_by_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the full ranked vocabulary with cumulative coverage, in files whose names sort in rank order."""
    return save_table(
        frequency_list(count_words(spark, data_dir)), output_or_scratch(spark, output)
    )


SORT_BY_FREQUENCY_SQL = f"""
WITH {CORPUS_CTES}
SELECT rank, word, cnt, sum(cnt) OVER (ORDER BY rank) / sum(cnt) OVER () AS coverage
FROM {ranked("counts", k=None)}
"""
