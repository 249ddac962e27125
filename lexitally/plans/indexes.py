"""Corpus indexing and search: an inverted index and a term-document matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs import search
from lexitally.jobs.exports import export_term_document_matrix
from lexitally.operators.indexes import build_line_postings, merge_postings
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    DISTINCT_LINES,
    ranked,
    build_word_ctes,
)
from lexitally.session import small_tasks
from lexitally.sources.buckets import estimate_num_buckets
from lexitally.sources.index_files import read_index, write_index
from lexitally.sources.scratch import output_or_scratch
from lexitally.sources.tables import Tables

EXAMPLE_REQUESTS = (
    "Yorbam",
    "quafei; jorbrus",
    "drajan emithd munselk drajan",
    "qqzy lowena",
)


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save an inverted index mapping each word to the files and lines that contain it."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output)
    lines = tables.read("corpus_lines")
    with small_tasks(lines):
        write_index(
            build_line_postings(lines, tables.rules()),
            output,
            estimate_num_buckets(lines),
        )
    return merge_postings(read_index(spark, output))


INVERTED_INDEX_SQL = f"""
WITH {build_word_ctes(DISTINCT_LINES)}
SELECT word, file_name, folder, count(*) AS cnt, list_sort(list(DISTINCT byte_offset)) AS offsets
FROM words GROUP BY ALL
"""


def term_document_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the per-file counts as sparse vectors, along with the vocabulary that maps words to IDs."""
    tables = Tables(spark, data_dir)
    return export_term_document_matrix(
        tables.lines(), tables.rules(), output_or_scratch(spark, output)
    )


TERM_DOCUMENT_MATRIX_SQL = f"""
WITH {CORPUS_CTES}, vocabulary AS (SELECT word, rank - 1 AS word_id FROM {ranked("counts", k=None)}), vectors AS (
    SELECT file_name, list(word_id ORDER BY word_id) AS ids, list(cnt ORDER BY word_id) AS occurrences
    FROM file_counts JOIN vocabulary USING (word) GROUP BY file_name
)
SELECT file_name, coalesce(ids, []) AS word_ids, coalesce(occurrences, []) AS counts
FROM (SELECT DISTINCT file_name FROM corpus_lines) LEFT JOIN vectors USING (file_name)
"""


def search_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests: Sequence[str] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Return the top 100 files by BM25 score for each search request, using a saved index."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output)
    rules = tables.rules()
    search.save_search_index(tables.lines(), rules, output)
    return search.search_files(spark, output, requests, rules)


_REQUESTS_SUBQUERY = f"(SELECT request, request AS text FROM unnest({list(EXAMPLE_REQUESTS)}) AS listed(request))"
SEARCH_FILES_SQL = f"""
WITH {CORPUS_CTES}, terms AS (WITH {build_word_ctes(_REQUESTS_SUBQUERY)} SELECT DISTINCT request, word FROM words),
lengths AS (SELECT file_name, sum(cnt) AS size, count(*) OVER () AS files, avg(sum(cnt)) OVER () AS mean_size
            FROM file_counts GROUP BY file_name),
postings AS (SELECT *, count(*) OVER (PARTITION BY word) AS holders FROM file_counts), scores AS (
    SELECT request, file_name, sum(
        ln(1 + (files - holders + 0.5) / (holders + 0.5)) * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * size / mean_size))
    ) AS score
    FROM postings JOIN terms USING (word) JOIN lengths USING (file_name) GROUP BY ALL
)
SELECT request, row_number() OVER (PARTITION BY request ORDER BY round(score, 6) DESC, file_name) AS rank,
       file_name, score
FROM scores QUALIFY rank <= 100
"""
