"""Top-100 reports over folder and table inputs, and cross-report views."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs import run_reports as folder_job
from lexitally.jobs.output_folder import read_reports
from lexitally.jobs.resumable import ResumableReports
from lexitally.operators import ranking, reports
from lexitally.operators.catalog import count_words_by_label
from lexitally.operators.counts import count_words
from lexitally.operators.speeches import extract_speech_lines
from lexitally.operators.tokens import explode_lines
from lexitally.plans.counts import (
    count_words_by_document,
    top_words,
    top_words_by_document,
)
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    DISTINCT_LINES,
    IS_VALID_TOKEN,
    DISTINCT_FILE_LABELS,
    TOKEN_PATTERN,
    build_count_subquery,
    ranked,
    report,
    build_word_ctes,
)
from lexitally.rules import TokenRules
from lexitally.session import SINGLE_HASH_TABLE, temporary_settings, get_unset_settings
from lexitally.sources import filesystem, report_files
from lexitally.sources.lists import write_patterns, write_stop_words
from lexitally.sources.scratch import (
    materialize,
    new_scratch_path,
    output_or_scratch,
    save_table,
    scratch_scope,
)
from lexitally.sources.tables import Tables

# Common punctuation, and the most common English, French, German and Spanish function words.
PROSE_RULES = TokenRules(
    patterns=[r'[.,;:!?"()\[\]|#$%&]'],
    stop_words="the and of to in a is that for it de la der die und que".split(),
)


def run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job on the archived input folder with stop words and skip patterns; return its reports."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output)
    with scratch_scope(spark):
        input_dir = tables.unpack_input_folder()
        lists_dir = new_scratch_path(spark, "lists")
        stop_words_path = f"{lists_dir}/stop_words"
        patterns_path = f"{lists_dir}/patterns.txt"
        write_stop_words(tables.read("stop_words"), stop_words_path)
        write_patterns(spark, tables.pattern_rules().patterns, patterns_path)
        folder_job.run_reports(
            spark, input_dir, output, stop_words=stop_words_path, patterns=patterns_path
        )
    return read_reports(spark, output)


def run_reports_no_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the main job on the archived input folder without stop words or skip patterns; return its reports."""
    output = output_or_scratch(spark, output)
    with scratch_scope(spark):
        folder_job.run_reports(
            spark, Tables(spark, data_dir).unpack_input_folder(), output
        )
    return read_reports(spark, output)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus top 100 with formatted report lines, without writing a file."""
    return reports.format_report(top_words(spark, data_dir))


def corpus_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus top 100 to a single text file and read it back."""
    output = output_or_scratch(spark, output)
    report_files.write_corpus_report(format_report(spark, data_dir), output)
    return report_files.read_corpus_report(spark, output)


CORPUS_REPORT_SQL = f"WITH {CORPUS_CTES} SELECT * FROM {report('counts')}"


def document_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each file's top 100 words to a separate text file and return the report entries."""
    output = output_or_scratch(spark, output)
    filesystem.require_path_absent(spark, output)
    with temporary_settings(spark, get_unset_settings(spark, SINGLE_HASH_TABLE)):
        entries = reports.format_report(
            materialize(top_words_by_document(spark, data_dir))
        )
    report_files.write_document_reports(entries, output)
    return entries


DOCUMENT_REPORT_SQL = (
    f"WITH {CORPUS_CTES} SELECT * FROM {report('file_counts', 'file_name')}"
)


def resume_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the corpus and per-file reports in two runs: one saves the counts, the next resumes from them."""
    tables = Tables(spark, data_dir)
    output = output_or_scratch(spark, output)
    lines, rules = tables.lines(), tables.rules()
    ResumableReports(spark, output).count(lines, rules)
    ResumableReports(spark, output).run(lines, rules)
    return read_reports(spark, output)


RESUME_REPORTS_SQL = f"""
WITH {CORPUS_CTES}
SELECT 'corpus' AS scope, '' AS doc, * FROM {report("counts")}
UNION ALL SELECT 'file', * FROM {report("file_counts", "file_name")}
"""


def text_table_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus and per-document reports from ``documents``, treating each source as one document."""
    return reports.text_table_reports(
        Tables(spark, data_dir).documents(), PROSE_RULES, key="source"
    )


_PROSE_WORDS = f"""
tokens AS (
    SELECT coalesce(source, '') AS doc, unnest(regexp_extract_all(stripped, {TOKEN_PATTERN})) AS word
    FROM (SELECT source, regexp_replace(lower(text), '{PROSE_RULES.patterns[0]}', ' ', 'g') AS stripped FROM documents)
), words AS (
    SELECT * FROM tokens WHERE {IS_VALID_TOKEN} AND word NOT IN {tuple(sorted(PROSE_RULES.stop_words))}
)"""

TEXT_TABLE_REPORTS_SQL = f"""
WITH {_PROSE_WORDS}
SELECT 'corpus' AS scope, '' AS doc, * FROM {report(build_count_subquery("words"))}
UNION ALL SELECT 'source', * FROM {report(build_count_subquery("words", "doc"), "doc")}
"""


def write_corpus_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top 100 words of the ``documents`` table to a single text file and read it back."""
    output = output_or_scratch(spark, output)
    lines = explode_lines(Tables(spark, data_dir).documents())
    report_files.write_corpus_report(reports.corpus_report(lines, PROSE_RULES), output)
    return report_files.read_corpus_report(spark, output)


WRITE_CORPUS_REPORT_SQL = (
    f"WITH {_PROSE_WORDS} SELECT * FROM {report(build_count_subquery('words'))}"
)


def write_document_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one top-100 text file per source in the ``documents`` table and read them back."""
    output = output_or_scratch(spark, output)
    lines = (
        explode_lines(Tables(spark, data_dir).documents())
        .withColumnRenamed("source", "doc")
        .fillna({"doc": ""})
    )
    report_files.write_document_reports(
        reports.document_report(lines, PROSE_RULES, key="doc"), output, "doc"
    )
    return report_files.read_document_reports(spark, output, "doc")


WRITE_DOCUMENT_REPORTS_SQL = f"WITH {_PROSE_WORDS} SELECT * FROM {report(build_count_subquery('words', 'doc'), 'doc')}"


def top_words_per_row(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the top 100 words per row of ``documents`` as one table, applying no stop words or skip patterns."""
    rankings = reports.top_words_per_row(
        Tables(spark, data_dir).documents(), TokenRules(), key="doc_id"
    )
    return save_table(rankings, output_or_scratch(spark, output))


TOP_WORDS_PER_ROW_SQL = f"""
WITH tokens AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), {TOKEN_PATTERN})) AS word FROM documents),
words AS (SELECT * FROM tokens WHERE {IS_VALID_TOKEN})
SELECT doc_id, rank, word, cnt FROM {ranked(build_count_subquery("words", "doc_id"), "doc_id")}
"""


def top_words_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top 100 including ties, flagging the tied words that the report cutoff excludes."""
    return reports.top_words_with_ties(count_words_by_document(spark, data_dir))


TOP_WORDS_WITH_TIES_SQL = f"""
WITH {CORPUS_CTES}
SELECT file_name, word, cnt, rank() OVER (PARTITION BY file_name ORDER BY cnt DESC) AS shared_rank,
       row_number() OVER (PARTITION BY file_name ORDER BY cnt DESC, word) <= 100 AS in_report
FROM file_counts QUALIFY shared_rank <= 100
"""


def common_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-file reports by word and compare them with the corpus counts."""
    return reports.common_top_words(count_words_by_document(spark, data_dir))


COMMON_TOP_WORDS_SQL = f"""
WITH {CORPUS_CTES}
SELECT word, count(*) AS lists, count(*) = (SELECT count(DISTINCT file_name) FROM file_counts) AS in_all,
       min(rank) AS best_rank, sum(listed.cnt)::BIGINT AS listed_cnt, min(counts.cnt) AS corpus_cnt
FROM {ranked("file_counts", "file_name")} AS listed JOIN counts USING (word) GROUP BY word
"""


def top_words_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words per author and genre, per author, per genre and overall."""
    tables = Tables(spark, data_dir)
    counts = count_words_by_label(
        tables.lines(), tables.labels(), tables.rules(), by=["author", "genre"]
    )
    return reports.top_words_by_catalog(counts)


TOP_WORDS_BY_CATALOG_SQL = f"""
WITH {CORPUS_CTES}, labelled AS (
    SELECT coalesce(author, '') AS author, coalesce(genre, '') AS genre, word
    FROM words LEFT JOIN {DISTINCT_FILE_LABELS} USING (file_name)
), scoped AS (
    SELECT 'author_genre' AS scope, author, genre, word FROM labelled
    UNION ALL SELECT 'author', author, '*', word FROM labelled
    UNION ALL SELECT 'genre', '*', genre, word FROM labelled
    UNION ALL SELECT 'all', '*', '*', word FROM labelled
)
SELECT scope, author, genre, rank, word, cnt
FROM {ranked(build_count_subquery("scoped", "scope, author, genre"), "scope, author, genre")}
"""


def speaker_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words per speaker in each play, excluding headings and stage directions."""
    tables = Tables(spark, data_dir)
    group_cols = ["file_name", "speaker"]
    return ranking.top_words(
        count_words(
            extract_speech_lines(tables.read("corpus_lines")),
            tables.rules(),
            group_cols,
        ),
        by=group_cols,
    )


_HEADING = r"'^(\p{Lu}+(?: \p{Lu}+)*)\t'"
SPEAKER_REPORTS_SQL = f"""
WITH attributed AS (
    SELECT file_name, text, last_value(nullif(regexp_extract(text, {_HEADING}, 1), '') IGNORE NULLS)
           OVER (PARTITION BY file_name, folder ORDER BY byte_offset) AS speaker
    FROM {DISTINCT_LINES}
), spoken AS (
    SELECT file_name, speaker, regexp_replace(text, {_HEADING}, '') AS text
    FROM attributed WHERE speaker IS NOT NULL AND NOT starts_with(attributed.text, chr(9) || '[')
), {build_word_ctes("spoken")}
SELECT file_name, speaker, rank, word, cnt FROM {ranked(build_count_subquery("words", "file_name, speaker"), "file_name, speaker")}
"""
