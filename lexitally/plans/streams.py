"""Query plans that backfill the streaming jobs by replaying tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    LATEST_UPDATES_CTES,
    WRITTEN_DAY,
    build_count_subquery,
    ranked,
    build_word_ctes,
)
from lexitally.sources.buckets import estimate_num_buckets
from lexitally.sources.scratch import output_or_scratch
from lexitally.sources.tables import Tables
from lexitally.streaming.counts import (
    CorpusReportStream,
    NewWordStream,
    TokenTotalStream,
    WordCountStream,
)
from lexitally.streaming.daily import DailyTopWordStream, WordBurstStream
from lexitally.streaming.documents import DocumentReportStream
from lexitally.streaming.replay import replay_archive, replay_table


def stream_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the corpus word counts incrementally as lines arrive."""
    tables = Tables(spark, data_dir)
    job = WordCountStream(spark, output_or_scratch(spark, output), tables.rules())
    return replay_table(job, tables.lines())


def stream_corpus_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the corpus report as text files arrive in a watched folder."""
    tables = Tables(spark, data_dir)
    job = CorpusReportStream(spark, output_or_scratch(spark, output), tables.rules())
    return replay_archive(job, tables.read("raw_files"))


def stream_document_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each file's top 100 words from out-of-order upserts and deletes."""
    tables = Tables(spark, data_dir)
    updates = tables.read("file_updates")
    job = DocumentReportStream(
        spark,
        output_or_scratch(spark, output),
        tables.rules(),
        buckets=estimate_num_buckets(updates),
    )
    return replay_table(job, updates)


STREAM_DOCUMENT_REPORTS_SQL = f"""
WITH {LATEST_UPDATES_CTES}, {build_word_ctes("put_lines")}
SELECT file_name, rank, word, cnt FROM {ranked(build_count_subquery("words", "file_name"), "file_name")}
"""


def stream_daily_top_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top 100 words per day, excluding lines that arrive more than 24 hours late."""
    tables = Tables(spark, data_dir)
    job = DailyTopWordStream(spark, output_or_scratch(spark, output), tables.rules())
    return replay_table(job, tables.lines())


STREAM_DAILY_TOP_WORDS_SQL = f"""
WITH {CORPUS_CTES}, timely AS (
    SELECT {WRITTEN_DAY} AS day, word FROM words WHERE arrived_at <= written_at + INTERVAL 24 HOURS
)
SELECT day, rank, word, cnt FROM {ranked(build_count_subquery("timely", "day"), "day")}
"""


def stream_totals_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines and retained tokens per folder and arrival date, deduplicating redelivered lines."""
    tables = Tables(spark, data_dir)
    job = TokenTotalStream(spark, output_or_scratch(spark, output), tables.rules())
    return replay_table(job, tables.lines())


STREAM_TOTALS_ONCE_SQL = f"""
WITH unique_lines AS (
    SELECT DISTINCT file_name, folder, byte_offset, text, make_timestamp(epoch_us(arrived_at))::DATE AS day
    FROM corpus_lines
), {build_word_ctes("unique_lines")}
SELECT folder, day, count(DISTINCT line_no) AS n_lines, count(word) AS input_words
FROM normalized LEFT JOIN words USING (folder, day, line_no) GROUP BY folder, day
"""


def stream_new_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the event time and file of each word's first occurrence, updating them as older lines arrive."""
    tables = Tables(spark, data_dir)
    job = NewWordStream(spark, output_or_scratch(spark, output), tables.rules())
    return replay_table(job, tables.lines())


STREAM_NEW_WORDS_SQL = f"""
WITH {CORPUS_CTES}
SELECT word, written_at AS first_written_at, file_name FROM words WHERE written_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY word ORDER BY written_at, file_name) = 1
"""


def stream_word_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect spikes in daily relative word frequency against the prior seven days, updating as late lines arrive."""
    tables = Tables(spark, data_dir)
    job = WordBurstStream(spark, output_or_scratch(spark, output), tables.rules())
    return replay_table(job, tables.lines())


STREAM_WORD_BURSTS_SQL = f"""
WITH {CORPUS_CTES}, dated AS (SELECT {WRITTEN_DAY} AS day, word FROM words WHERE written_at IS NOT NULL),
daily AS {build_count_subquery("dated", "day")}, totals AS (SELECT day, count(*) AS cnt FROM dated GROUP BY day), rated AS (
    SELECT day, word, cnt, (SELECT cnt FROM totals WHERE day = this.day) AS day_total,
           (SELECT coalesce(sum(cnt), 0)::BIGINT FROM daily
            WHERE word = this.word AND day BETWEEN this.day - 7 AND this.day - 1) AS prior_cnt,
           (SELECT coalesce(sum(cnt), 0)::BIGINT FROM totals
            WHERE day BETWEEN this.day - 7 AND this.day - 1) AS prior_total
    FROM daily AS this WHERE cnt >= 10
)
SELECT * FROM rated WHERE cnt * prior_total >= 5 * (prior_cnt + 1) * day_total
"""
