"""Diagnostics for how the token filters, stop words and skip patterns affect the corpus."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import list_tuning
from lexitally.plans.counts import count_words, count_words_by_document
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    IS_VALID_TOKEN,
    IS_INTEGER,
    IS_STOP_WORD,
    IS_WORD,
    PATTERNS_CTE,
    TOKEN_PATTERN,
    build_count_subquery,
    ranked,
)
from lexitally.sources.lists import write_stop_words
from lexitally.sources.scratch import materialize, output_or_scratch
from lexitally.sources.tables import Tables

_PROFILE_WORDS_CTES = f"""{CORPUS_CTES},
unstripped AS (SELECT unnest(regexp_extract_all(lower(text), {TOKEN_PATTERN})) AS word FROM corpus_lines),
kept AS (
    SELECT 'clean' AS profile, word FROM words
    UNION ALL SELECT 'coded_document', word FROM tokens WHERE NOT {IS_STOP_WORD}
    UNION ALL SELECT 'coded_corpus', word FROM tokens WHERE {IS_VALID_TOKEN}
    UNION ALL SELECT 'published', word FROM unstripped WHERE {IS_VALID_TOKEN}
)"""


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained token count and vocabulary size for each of the four rule profiles."""
    tables = Tables(spark, data_dir)
    return list_tuning.profile_totals(tables.lines(), tables.rules())


TOTAL_WORDS_SQL = f"""
WITH {_PROFILE_WORDS_CTES}
SELECT profile, count(word) AS input_words, count(DISTINCT word) AS distinct_words
FROM (VALUES ('clean'), ('coded_document'), ('coded_corpus'), ('published')) AS profiles(profile)
LEFT JOIN kept USING (profile) GROUP BY profile
"""


def rule_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the corpus top 100 across the four rule profiles."""
    tables = Tables(spark, data_dir)
    return list_tuning.profile_ranks(tables.lines(), tables.rules())


RULE_PROFILE_COMPARISON_SQL = f"""
WITH {_PROFILE_WORDS_CTES}
SELECT word, min(rank) FILTER (profile = 'clean') AS clean_rank,
       min(rank) FILTER (profile = 'coded_document') AS coded_document_rank,
       min(rank) FILTER (profile = 'coded_corpus') AS coded_corpus_rank,
       min(rank) FILTER (profile = 'published') AS published_rank
FROM {ranked(build_count_subquery("kept", "profile"), "profile")} GROUP BY word
"""


def token_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed from each file by the length, integer and stop-word filters."""
    tables = Tables(spark, data_dir)
    return list_tuning.token_filter_funnel(tables.lines(), tables.rules())


TOKEN_FILTER_FUNNEL_SQL = f"""
WITH {CORPUS_CTES}, files AS (SELECT file_name, count(*) AS n_lines FROM corpus_lines GROUP BY file_name)
SELECT file_name, n_lines, count(word) AS tokens, count(*) FILTER (length(word) < 3) AS too_short,
       count(*) FILTER (length(word) >= 3 AND {IS_INTEGER}) AS integers,
       count(*) FILTER ({IS_VALID_TOKEN} AND {IS_STOP_WORD}) AS stopped, count(*) FILTER ({IS_WORD}) AS kept
FROM files LEFT JOIN tokens USING (file_name) GROUP BY file_name, n_lines
"""


def stop_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each stop word, to identify unused entries."""
    tables = Tables(spark, data_dir)
    return list_tuning.stop_word_usage(
        tables.lines(), tables.read("stop_words"), tables.pattern_rules()
    )


STOP_WORD_USAGE_SQL = f"""
WITH {CORPUS_CTES}, entries AS (SELECT word, count(*) AS listed FROM stop_words WHERE word IS NOT NULL GROUP BY word)
SELECT word, listed, count(file_name) AS hits, count(DISTINCT file_name) AS files
FROM entries LEFT JOIN tokens USING (word) GROUP BY word, listed
"""


def pattern_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for each skip pattern, to identify unused and shadowed patterns."""
    tables = Tables(spark, data_dir)
    return list_tuning.pattern_usage(tables.lines(), tables.read("skip_patterns"))


PATTERN_USAGE_SQL = f"""
WITH RECURSIVE {PATTERNS_CTE}, steps AS (SELECT *, row_number() OVER (ORDER BY pos) AS step FROM patterns), visits AS (
    SELECT 1 AS step, lower(text) AS text FROM corpus_lines
    UNION ALL SELECT step + 1, regexp_replace(text, pattern, ' ', 'g') FROM visits JOIN steps USING (step)
)
SELECT pos, pattern, coalesce(sum(found), 0)::BIGINT AS matches, count(*) FILTER (found > 0) AS lines_hit
FROM (SELECT *, len(regexp_extract_all(text, pattern)) AS found FROM steps LEFT JOIN visits USING (step))
GROUP BY pos, pattern
"""


def stop_word_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find words that pass all filters but occur in nearly every file; write the stop list with them added."""
    candidates = materialize(
        list_tuning.stop_word_candidates(count_words_by_document(spark, data_dir))
    )
    extended_stop_words = (
        Tables(spark, data_dir)
        .read("stop_words")
        .unionByName(candidates.select("word"))
    )
    write_stop_words(extended_stop_words, output_or_scratch(spark, output))
    return candidates


STOP_WORD_CANDIDATES_SQL = f"""
WITH {CORPUS_CTES}
SELECT word, count(*) AS files, count(*) / (SELECT count(DISTINCT file_name) FROM file_counts) AS file_share,
       sum(cnt)::BIGINT AS cnt
FROM file_counts GROUP BY word HAVING 5 * files >= 4 * (SELECT count(DISTINCT file_name) FROM file_counts)
"""


def likely_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop-word candidates that are nearly always capitalized, such as names and speaker headings."""
    tables = Tables(spark, data_dir)
    return list_tuning.likely_names(tables.lines(), tables.rules())


def leftover_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find punctuation and invisible characters that the skip patterns miss and that fragment word counts."""
    return list_tuning.leftover_punctuation(count_words(spark, data_dir))


LEFTOVER_PUNCTUATION_SQL = rf"""
WITH {CORPUS_CTES}, marks AS (
    SELECT word, cnt, unnest(regexp_extract_all(word, '[^\pL\pM\pN]')) AS mark FROM counts
)
SELECT unicode(mark)::BIGINT AS code_point, sum(cnt)::BIGINT AS occurrences,
       count(DISTINCT word) AS distinct_words, first(word ORDER BY cnt DESC, word) AS top_word
FROM marks GROUP BY mark
"""
