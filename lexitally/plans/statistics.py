"""Query plans that derive distributions, keywords and trends from word counts."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import keywords, statistics, trends
from lexitally.operators.catalog import count_words_by_label
from lexitally.plans.counts import count_words, count_words_by_document
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    DISTINCT_FILE_LABELS,
    WRITTEN_DAY,
    build_count_subquery,
    ranked,
)
from lexitally.sources.tables import Tables


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words at each frequency, and the words and tokens retained at each minimum-count threshold."""
    return statistics.frequency_spectrum(count_words(spark, data_dir))


FREQUENCY_SPECTRUM_SQL = f"""
WITH {CORPUS_CTES}
SELECT cnt, count(*) AS words, (sum(count(*)) OVER at_least)::BIGINT AS words_kept,
       (sum(sum(cnt)) OVER at_least)::BIGINT AS tokens_kept
FROM counts GROUP BY cnt WINDOW at_least AS (ORDER BY cnt DESC)
"""


def file_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's lexical diversity and the share of its tokens covered by its top 100 words."""
    lines = Tables(spark, data_dir).read("corpus_lines")
    return statistics.vocabulary_profile(
        count_words_by_document(spark, data_dir), lines
    )


FILE_VOCABULARY_PROFILE_SQL = f"""
WITH {CORPUS_CTES}, shares AS (
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY file_name) AS p FROM {ranked("file_counts", "file_name", k=None)}
)
SELECT file_name, coalesce(sum(cnt), 0)::BIGINT AS words, count(word) AS distinct_words,
       count(*) FILTER (cnt = 1) AS once_words, sum(-p * log2(p)) AS entropy,
       sum(p) FILTER (rank <= 100) AS top_share
FROM (SELECT DISTINCT file_name FROM corpus_lines) LEFT JOIN shares USING (file_name) GROUP BY file_name
"""


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each file to help detect anomalous word distributions."""
    return statistics.zipf_fit(count_words_by_document(spark, data_dir))


ZIPF_FIT_SQL = f"""
WITH {CORPUS_CTES}
SELECT file_name, count(*) AS distinct_words, regr_slope(ln(cnt), ln(rank)) AS slope,
       regr_intercept(ln(cnt), ln(rank)) AS intercept, regr_r2(ln(cnt), ln(rank)) AS r2
FROM {ranked("file_counts", "file_name", k=None)} GROUP BY file_name HAVING min(cnt) < max(cnt)
"""


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's document frequency and dispersion across files."""
    return statistics.word_dispersion(count_words_by_document(spark, data_dir))


WORD_DISPERSION_SQL = f"""
WITH {CORPUS_CTES}, shares AS (
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY word) AS of_word,
           sum(cnt) OVER (PARTITION BY file_name) / sum(cnt) OVER () AS of_all
    FROM file_counts
)
SELECT word, sum(cnt)::BIGINT AS cnt, count(*) AS files, max(cnt) AS max_cnt,
       (sum(abs(of_word - of_all)) + 1 - sum(of_all)) / 2 AS unevenness
FROM shares GROUP BY word
"""


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 keywords per file by TF-IDF score."""
    return keywords.tfidf_keywords(count_words_by_document(spark, data_dir))


TFIDF_KEYWORDS_SQL = f"""
WITH {CORPUS_CTES}, scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS files,
           cnt * ln((SELECT count(DISTINCT file_name) FROM file_counts) / files) AS score
    FROM file_counts
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, word) AS rank,
       word, cnt, files, score
FROM scored WHERE score > 0 QUALIFY rank <= 100
"""


def top_files_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 files for each word by occurrence count."""
    return keywords.top_files_per_word(count_words_by_document(spark, data_dir))


TOP_FILES_PER_WORD_SQL = f"""
WITH {CORPUS_CTES}
SELECT word, row_number() OVER (PARTITION BY word ORDER BY cnt DESC, file_name) AS rank, file_name, cnt,
       cnt / sum(cnt) OVER (PARTITION BY word) AS share
FROM file_counts QUALIFY rank <= 10
"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's 100 most overrepresented words, by log-likelihood against the rest of the corpus."""
    tables = Tables(spark, data_dir)
    counts = count_words_by_label(
        tables.lines(), tables.labels(), tables.rules(), by=["author"]
    )
    return keywords.distinctive_words(counts, "author")


DISTINCTIVE_WORDS_SQL = f"""
WITH {CORPUS_CTES}, labelled AS (SELECT author, word FROM words LEFT JOIN {DISTINCT_FILE_LABELS} USING (file_name)), totals AS (
    SELECT *, sum(cnt) OVER (PARTITION BY word) AS of_word, sum(cnt) OVER (PARTITION BY author) AS of_author,
           sum(cnt) OVER () AS of_all
    FROM {build_count_subquery("labelled", "author")}
), scored AS (
    SELECT *, (of_word - cnt)::BIGINT AS rest_cnt, of_word * of_author / of_all AS expected,
           2 * cnt * ln(cnt / expected)
           + CASE WHEN rest_cnt > 0 THEN 2 * rest_cnt * ln(rest_cnt / (of_word - expected)) ELSE 0 END AS score
    FROM totals WHERE author IS NOT NULL AND cnt * of_all > of_word * of_author
)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY round(score, 6) DESC, word) AS rank,
       word, cnt, rest_cnt, score
FROM scored QUALIFY rank <= 100
"""


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words per week with their rank and count from the previous week."""
    tables = Tables(spark, data_dir)
    return trends.weekly_rank_changes(
        trends.count_words_by_week(tables.lines(), tables.rules())
    )


WEEKLY_RANK_CHANGES_SQL = f"""
WITH {CORPUS_CTES}, dated AS (
    SELECT date_trunc('week', {WRITTEN_DAY})::DATE AS week_start, word FROM words WHERE written_at IS NOT NULL
), weeks AS {ranked(build_count_subquery("dated", "week_start"), "week_start", k=None)}
SELECT this.week_start, this.rank, this.word, this.cnt, prev.rank AS prev_rank, coalesce(prev.cnt, 0) AS prev_cnt
FROM weeks AS this LEFT JOIN weeks AS prev ON prev.word = this.word AND prev.week_start = this.week_start - 7
WHERE this.rank <= 100
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative word counts and vocabulary sizes."""
    tables = Tables(spark, data_dir)
    return trends.vocabulary_growth(
        trends.count_words_by_day(tables.lines(), tables.rules())
    )


VOCABULARY_GROWTH_SQL = f"""
WITH {CORPUS_CTES}, dated AS (
    SELECT {WRITTEN_DAY} AS day, word, min(day) OVER (PARTITION BY word) AS first_day
    FROM words WHERE written_at IS NOT NULL
), days AS (
    SELECT day, count(*) AS words, count(DISTINCT word) AS distinct_words,
           count(DISTINCT word) FILTER (day = first_day) AS new_words
    FROM dated GROUP BY day
)
SELECT *, (sum(words) OVER so_far)::BIGINT AS total_words, (sum(new_words) OVER so_far)::BIGINT AS vocabulary
FROM days WINDOW so_far AS (ORDER BY day)
"""
