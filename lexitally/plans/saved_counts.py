"""Query plans that save word counts or process the counts saved by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs import counting, ranking
from lexitally.jobs.output_folder import COUNTS, read_reports
from lexitally.jobs.sequence_file_reports import run_reports_via_sequence_files
from lexitally.operators.quarantine import get_valid_rows
from lexitally.operators.saved_counts import (
    validate_packed_counts,
    validate_word_counts,
    reconcile_counts,
    rollup_file_counts,
)
from lexitally.plans.counts import count_words_by_document
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    IS_VALID_TOKEN,
    IS_STOP_WORD,
    IS_WORD,
    DOC_LABEL,
    UNPACKED_COUNTS_CTES,
    ranked,
    report,
)
from lexitally.sources import count_files
from lexitally.sources.scratch import output_or_scratch
from lexitally.sources.tables import Tables


def write_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-file counts, with all filters applied, to Parquet and read them back."""
    output = output_or_scratch(spark, output)
    count_files.write_counts(count_words_by_document(spark, data_dir), output)
    return count_files.read_counts(spark, output)


def save_file_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-file counts, excluding stop words, to a SequenceFile with packed keys and read them back."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output)
    counting.save_file_counts(
        tables.lines(), tables.rules().profile("coded_document"), output, "sequencefile"
    )
    return count_files.read_sequence_file(spark, f"{output}/{COUNTS}", key="packed_key")


SAVE_FILE_COUNTS_SQL = f"""
WITH {CORPUS_CTES}
SELECT word || '#' || file_name AS packed_key, count(*) AS cnt
FROM tokens WHERE NOT {IS_STOP_WORD} AND NOT contains(file_name, '#') GROUP BY word, file_name
"""


def save_corpus_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write corpus counts, including stop words, to a SequenceFile and read them back."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output)
    counting.save_corpus_counts(
        tables.lines(), tables.pattern_rules(), output, "sequencefile"
    )
    return count_files.read_counts(spark, f"{output}/{COUNTS}", "sequencefile")


SAVE_CORPUS_COUNTS_SQL = f"""
WITH {CORPUS_CTES} SELECT word, count(*) AS cnt FROM tokens WHERE {IS_VALID_TOKEN} GROUP BY word
"""


def sequence_file_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the corpus and per-document reports from counts staged as SequenceFiles."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output)
    run_reports_via_sequence_files(tables.lines(), tables.rules(), output)
    return read_reports(spark, output)


SEQUENCE_FILE_REPORTS_SQL = f"""
WITH {CORPUS_CTES}, overall AS (SELECT word, count(*) AS cnt FROM tokens WHERE {IS_VALID_TOKEN} GROUP BY ALL), by_label AS (
    SELECT {DOC_LABEL} AS doc, word, count(*) AS cnt
    FROM tokens WHERE NOT {IS_STOP_WORD} AND NOT contains(file_name, '#') AND doc <> '' GROUP BY ALL
)
SELECT 'corpus' AS scope, '' AS doc, * FROM {report("overall")}
UNION ALL SELECT 'file', * FROM {report("by_label", "doc")}
"""


def read_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the saved per-file counts, unpack their keys and compact them into one table."""
    saved_counts = Tables(spark, data_dir).read("saved_file_counts")
    return ranking.compact_saved_counts(saved_counts, output_or_scratch(spark, output))


READ_COUNTS_SQL = f"""
WITH {UNPACKED_COUNTS_CTES}
SELECT file_name, word, sum(cnt)::BIGINT AS cnt, count(DISTINCT run_id) AS runs FROM unpacked GROUP BY ALL
"""


def corpus_report_from_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the corpus report from saved word counts without reading the source text."""
    saved_counts = Tables(spark, data_dir).read("saved_word_counts")
    return ranking.rank_corpus_counts(saved_counts, output_or_scratch(spark, output))


CORPUS_REPORT_FROM_COUNTS_SQL = f"""
WITH counts AS (
    SELECT word, sum(cnt)::BIGINT AS cnt FROM saved_word_counts WHERE word <> '' AND cnt > 0 GROUP BY word
)
SELECT * FROM {report("counts")}
"""


def file_reports_from_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one report per document label from saved per-file counts without reading the source text."""
    saved_counts = Tables(spark, data_dir).read("saved_file_counts")
    return ranking.rank_file_counts(saved_counts, output_or_scratch(spark, output))


FILE_REPORTS_FROM_COUNTS_SQL = f"""
WITH {UNPACKED_COUNTS_CTES}, counts AS (
    SELECT {DOC_LABEL} AS doc, word, sum(cnt)::BIGINT AS cnt FROM unpacked WHERE doc <> '' GROUP BY ALL
)
SELECT * FROM {report("counts", "doc")}
"""


def rollup_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up saved per-file counts into the corpus top 100, applying the current filters."""
    tables = Tables(spark, data_dir)
    file_counts = get_valid_rows(
        validate_packed_counts(tables.read("saved_file_counts"))
    )
    return rollup_file_counts(file_counts, tables.stop_word_rules())


ROLLUP_SAVED_COUNTS_SQL = f"""
WITH {UNPACKED_COUNTS_CTES}, counts AS (
    SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT file_name) AS files
    FROM unpacked WHERE {IS_WORD} GROUP BY word
)
SELECT rank, word, cnt, files FROM {ranked("counts")}
"""


def reconcile_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each run's summed per-file counts and its saved corpus counts."""
    tables = Tables(spark, data_dir)
    file_counts = get_valid_rows(
        validate_packed_counts(tables.read("saved_file_counts"))
    )
    word_counts = get_valid_rows(validate_word_counts(tables.read("saved_word_counts")))
    return reconcile_counts(file_counts, word_counts, tables.stop_word_rules())


RECONCILE_SAVED_COUNTS_SQL = f"""
WITH {UNPACKED_COUNTS_CTES},
by_file AS (SELECT run_id, word, sum(cnt)::BIGINT AS cnt FROM unpacked WHERE {IS_WORD} GROUP BY ALL),
by_corpus AS (
    SELECT run_id, word, sum(cnt)::BIGINT AS cnt FROM saved_word_counts WHERE cnt > 0 AND {IS_WORD} GROUP BY ALL
)
SELECT run_id, word, coalesce(by_file.cnt, 0) AS file_total, coalesce(by_corpus.cnt, 0) AS corpus_total
FROM by_file FULL JOIN by_corpus USING (run_id, word) WHERE file_total <> corpus_total
"""
