"""Word context queries: n-grams, co-occurrence, frequent itemsets and spelling variants."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import graphs, keywords, phrases, spelling, word_sets
from lexitally.operators.ranking import REPORT_LENGTH
from lexitally.plans.counts import count_words
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    DISTINCT_LINES,
    build_count_subquery,
    ranked,
    build_word_ctes,
)
from lexitally.session import small_tasks
from lexitally.sources.scratch import materialize
from lexitally.sources.tables import Tables


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 bigrams and top 100 trigrams, including those that span line breaks."""
    tables = Tables(spark, data_dir)
    lines = tables.lines()
    with small_tasks(lines):
        counts = phrases.count_phrases(lines, tables.rules(), top=REPORT_LENGTH)
        return materialize(phrases.top_phrases(counts, REPORT_LENGTH))


PHRASE_REPORT_SQL = f"""
WITH {build_word_ctes(DISTINCT_LINES)}, runs AS (
    SELECT word || ' ' || lead(word) OVER text AS two, two || ' ' || lead(word, 2) OVER text AS three
    FROM words WINDOW text AS (PARTITION BY file_name, folder ORDER BY byte_offset, token_no)
), phrases AS (
    SELECT 2::BIGINT AS n, two AS phrase FROM runs UNION ALL SELECT 3, three FROM runs
)
SELECT n, row_number() OVER (PARTITION BY n ORDER BY count(*) DESC, phrase) AS rank, phrase, count(*) AS cnt
FROM phrases WHERE phrase IS NOT NULL GROUP BY n, phrase QUALIFY rank <= 100
"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bigrams by pointwise mutual information (PMI)."""
    tables = Tables(spark, data_dir)
    return phrases.collocations(phrases.count_bigrams(tables.lines(), tables.rules()))


COLLOCATIONS_SQL = f"""
WITH {CORPUS_CTES}, steps AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY line_no ORDER BY token_no) AS second_word FROM words
), pairs AS (SELECT *, count(*) AS cnt FROM steps WHERE second_word IS NOT NULL GROUP BY ALL)
SELECT *, log2(cnt * sum(cnt) OVER () / sum(cnt) OVER (PARTITION BY first_word)
               / sum(cnt) OVER (PARTITION BY second_word)) AS pmi
FROM pairs QUALIFY cnt >= 5
"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse co-occurrence matrix of words at most five positions apart."""
    tables = Tables(spark, data_dir)
    return phrases.word_cooccurrence(tables.lines(), tables.rules())


WORD_COOCCURRENCE_SQL = f"""
WITH {CORPUS_CTES}, nearby AS (
    SELECT file_name, word,
           list(word) OVER (PARTITION BY line_no ORDER BY token_no ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS later
    FROM words
)
SELECT least(word, other) AS word_a, greatest(word, other) AS word_b, count(*) AS cnt,
       count(DISTINCT file_name) AS files
FROM (SELECT file_name, word, unnest(later) AS other FROM nearby)
WHERE word <> other GROUP BY ALL HAVING cnt >= 2
"""


def keyword_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each file's most frequent word, with the surrounding tokens."""
    tables = Tables(spark, data_dir)
    lines = tables.read("corpus_lines")
    rules = tables.rules()
    return keywords.concordance(lines, keywords.top_word_per_file(lines, rules), rules)


KEYWORD_IN_CONTEXT_SQL = f"""
WITH {build_word_ctes(DISTINCT_LINES)}, placed AS (
    SELECT *, string_agg(word, ' ') OVER (line ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS on_left,
           string_agg(word, ' ') OVER (line ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS on_right
    FROM tokens WINDOW line AS (PARTITION BY line_no ORDER BY token_no)
)
SELECT file_name, folder, byte_offset, token_no, word,
       coalesce(on_left, '') AS left_text, coalesce(on_right, '') AS right_text
FROM placed JOIN {ranked(build_count_subquery("words", "file_name"), "file_name", k=1)} USING (file_name, word)
"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two or three words that frequently co-occur in a line, in any order."""
    tables = Tables(spark, data_dir)
    return word_sets.frequent_word_sets(tables.lines(), tables.rules())


FREQUENT_WORD_SETS_SQL = f"""
WITH {CORPUS_CTES}, support AS (SELECT greatest(10, count(DISTINCT line_no) / 5000) AS needed FROM words),
members AS (
    SELECT * FROM (SELECT DISTINCT line_no, word FROM words)
    QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT needed FROM support)
), pairs AS MATERIALIZED (
    SELECT line_no, one.word AS a, two.word AS b
    FROM members AS one JOIN members AS two USING (line_no) WHERE one.word < two.word
    QUALIFY count(*) OVER (PARTITION BY a, b) >= (SELECT needed FROM support)
)
SELECT a || ' ' || b AS words, 2::BIGINT AS n, count(*) AS n_lines FROM pairs GROUP BY a, b
UNION ALL
SELECT a || ' ' || one.b || ' ' || two.b, 3, count(*)
FROM pairs AS one JOIN pairs AS two USING (line_no, a) WHERE one.b < two.b
GROUP BY a, one.b, two.b HAVING count(*) >= (SELECT needed FROM support)
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's centrality in the bigram graph."""
    tables = Tables(spark, data_dir)
    return graphs.word_centrality(phrases.count_bigrams(tables.lines(), tables.rules()))


def spelling_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants that the reports count separately, and total their counts."""
    return spelling.spelling_families(count_words(spark, data_dir))


def accent_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are counted separately but differ only in the presence or form of their accents."""
    return spelling.accent_variants(count_words(spark, data_dir))
