"""Incremental updates to stored counts, without a full recomputation."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.daily_counts import DailyCounts
from lexitally.jobs.file_counts import FileCounts
from lexitally.jobs.live_report import LiveCorpusReport
from lexitally.jobs.word_totals import WordTotals
from lexitally.operators.counts import count_words
from lexitally.operators.quarantine import get_valid_rows
from lexitally.operators.saved_counts import validate_word_counts
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    IS_VALID_TOKEN,
    LATEST_UPDATES_CTES,
    WRITTEN_DAY,
    build_count_subquery,
    ranked,
    build_word_ctes,
)
from lexitally.sources.buckets import estimate_num_buckets
from lexitally.sources.scratch import output_or_scratch
from lexitally.sources.stored_table import Batch
from lexitally.sources.tables import Tables
from lexitally.streaming.replay import split_by_time

_OLD_AND_NEW_WORDS_CTES = f"""{LATEST_UPDATES_CTES}, all_lines AS (
    SELECT file_name, text, true AS is_old, file_name NOT IN (SELECT file_name FROM latest) AS is_new
    FROM corpus_lines UNION ALL SELECT file_name, text, false, true FROM put_lines
), {build_word_ctes("all_lines")},
old_words AS (SELECT * FROM words WHERE is_old), new_words AS (SELECT * FROM words WHERE is_new)"""


def merge_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the saved word counts as totals, then merge in the corpus counts exactly once."""
    tables = Tables(spark, data_dir)
    totals = WordTotals(spark, output_or_scratch(spark, output))
    totals.merge(
        get_valid_rows(validate_word_counts(tables.read("saved_word_counts"))),
        Batch("saved counts"),
    )
    totals.merge(count_words(tables.lines(), tables.pattern_rules()), Batch("corpus"))
    return totals.read()


MERGE_COUNTS_SQL = f"""
WITH {CORPUS_CTES},
saved AS (SELECT word, sum(cnt)::BIGINT AS n FROM saved_word_counts WHERE word <> '' AND cnt > 0 GROUP BY word),
fresh AS (SELECT word, count(*) AS n FROM tokens WHERE {IS_VALID_TOKEN} GROUP BY word)
SELECT word, coalesce(saved.n, 0) AS saved_cnt, coalesce(fresh.n, 0) AS new_cnt, saved_cnt + new_cnt AS cnt
FROM saved FULL JOIN fresh USING (word)
"""


def upsert_file_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply file inserts, updates and deletes to the stored per-file counts and return the result."""
    tables = Tables(spark, data_dir)
    lines = tables.lines()
    counts = FileCounts(
        spark,
        output_or_scratch(spark, output),
        tables.rules(),
        estimate_num_buckets(lines),
    )
    counts.load(lines)
    counts.apply(tables.read("file_updates"))
    return counts.read()


UPSERT_FILE_COUNTS_SQL = f"WITH {_OLD_AND_NEW_WORDS_CTES} SELECT * FROM {build_count_subquery('new_words', 'file_name')}"


def refresh_corpus_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the corpus report after file changes; return its words' old and new ranks and counts."""
    tables = Tables(spark, data_dir)
    lines = tables.lines()
    live_report = LiveCorpusReport(
        spark,
        output_or_scratch(spark, output),
        tables.rules(),
        buckets=estimate_num_buckets(lines),
    )
    live_report.load(lines)
    return live_report.refresh(tables.read("file_updates"), Batch("file updates"))


REFRESH_CORPUS_REPORT_SQL = f"""
WITH {_OLD_AND_NEW_WORDS_CTES}
SELECT word, CASE WHEN earlier.rank <= 100 THEN earlier.rank END AS old_rank,
       CASE WHEN later.rank <= 100 THEN later.rank END AS new_rank,
       coalesce(earlier.cnt, 0) AS old_cnt, coalesce(later.cnt, 0) AS new_cnt
FROM {ranked(build_count_subquery("old_words"), k=None)} AS earlier
FULL JOIN {ranked(build_count_subquery("new_words"), k=None)} AS later USING (word)
WHERE earlier.rank <= 100 OR later.rank <= 100
"""


def load_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load daily word counts in batches by arrival time. Late-arriving lines update earlier days."""
    tables = Tables(spark, data_dir)
    counts = DailyCounts(spark, output_or_scratch(spark, output), tables.rules())
    for batch_id, lines in enumerate(split_by_time(tables.lines(), "arrived_at")):
        counts.load(lines, Batch("arrivals", batch_id))
    return counts.read()


LOAD_DAILY_COUNTS_SQL = f"""
WITH {CORPUS_CTES}
SELECT {WRITTEN_DAY} AS day, word, count(*) AS cnt FROM words WHERE written_at IS NOT NULL GROUP BY ALL
"""
