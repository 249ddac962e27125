"""Query plans for each text processing step, from reading files to filtering tokens."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators import audits, tokens
from lexitally.operators.tokens import LINE_KEY
from lexitally.plans.sql_parts import (
    CORPUS_CTES,
    IS_INTEGER,
    IS_STOP_WORD,
    DOC_LABEL,
    PATTERNS_CTE,
    TOKEN_PATTERN,
    stripped,
)
from lexitally.sources import text_files
from lexitally.sources.tables import Tables


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived input folder and read each line with its file name."""
    return text_files.scan_with_file_name(
        spark, Tables(spark, data_dir).unpack_input_folder()
    )


def scan_with_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input folder recursively, returning each line with its file's base name."""
    return text_files.scan_with_file_name(
        spark, Tables(spark, data_dir).unpack_input_folder(), recursive=True
    )


def input_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input folder for files that would be skipped, are empty or contain invalid UTF-8."""
    return audits.audit_files(Tables(spark, data_dir).read("raw_files"))


INPUT_FOLDER_AUDIT_SQL = r"""
SELECT file_path,
       CASE WHEN contains(file_path, '/') THEN 'nested' WHEN left(file_path, 1) IN ('_', '.') THEN 'hidden'
            WHEN escaped = '' THEN 'empty' ELSE 'read' END AS status,
       octet_length(raw_bytes) AS n_bytes,
       len(regexp_extract_all(escaped, '\\x0D\\x0A|\\x0D|\\x0A'))
           + (NOT regexp_matches(escaped, '(^|\\x0D|\\x0A)$'))::BIGINT AS n_lines,
       starts_with(escaped, '\xEF\xBB\xBF') AS has_bom,
       try(decode(raw_bytes)) IS NOT NULL AS valid_utf8
FROM (SELECT *, raw_bytes::VARCHAR AS escaped FROM raw_files)
"""


def label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's report label, flagging collisions (merged reports) and empty labels (no report)."""
    return audits.label_documents(Tables(spark, data_dir).read("corpus_lines"))


LABEL_DOCUMENTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY doc) AS names_sharing,
       CASE WHEN doc = '' THEN 'empty' WHEN names_sharing > 1 THEN 'shared' ELSE 'ok' END AS status
FROM (
    SELECT file_name, {DOC_LABEL} AS doc, count(DISTINCT folder) AS folders, count(*) AS n_lines
    FROM corpus_lines GROUP BY file_name
)
"""


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to lowercase."""
    return tokens.lowercase_text(
        Tables(spark, data_dir).read("corpus_lines").select(*LINE_KEY, "text")
    )


LOWERCASE_TEXT_SQL = (
    "SELECT file_name, folder, byte_offset, lower(text) AS text FROM corpus_lines"
)


def strip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace punctuation pattern matches in each line with spaces, preserving case."""
    tables = Tables(spark, data_dir)
    return tokens.strip_patterns(
        tables.lines().select(*LINE_KEY, "text"), tables.pattern_rules().patterns
    )


STRIP_PATTERNS_SQL = f"""
WITH {PATTERNS_CTE} SELECT file_name, folder, byte_offset, text FROM {stripped("corpus_lines", "text")}
"""


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each line and replace punctuation pattern matches with spaces."""
    tables = Tables(spark, data_dir)
    return tokens.normalize_lines(
        tables.lines().select(*LINE_KEY, "text"), tables.pattern_rules().patterns
    )


NORMALIZE_LINES_SQL = (
    f"WITH {CORPUS_CTES} SELECT file_name, folder, byte_offset, text FROM normalized"
)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into raw tokens with their positions, preserving case and punctuation."""
    lines = Tables(spark, data_dir).lines().select(*LINE_KEY, "text")
    return tokens.tokenize_with_positions(lines).withColumnRenamed("word", "token")


TOKENIZE_LINES_SQL = f"""
SELECT file_name, folder, byte_offset, generate_subscripts(pieces, 1) AS token_no, unnest(pieces) AS token
FROM (SELECT *, regexp_extract_all(text, {TOKEN_PATTERN}) AS pieces FROM corpus_lines)
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each normalized line without applying any filters."""
    return tokens.tokenize(normalize_lines(spark, data_dir))


TOKENIZE_SQL = (
    f"WITH {CORPUS_CTES} SELECT file_name, folder, byte_offset, word FROM tokens"
)


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens with only the stop word filter applied."""
    return tokens.drop_stop_words(
        tokenize(spark, data_dir), Tables(spark, data_dir).stop_word_rules().stop_words
    )


DROP_STOP_WORDS_SQL = f"{TOKENIZE_SQL} WHERE NOT {IS_STOP_WORD}"


def drop_short_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that have at least three code points."""
    return tokens.drop_short_words(tokenize(spark, data_dir))


DROP_SHORT_WORDS_SQL = f"{TOKENIZE_SQL} WHERE length(word) >= 3"


def drop_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that are not integers."""
    return tokens.drop_integers(tokenize(spark, data_dir))


DROP_INTEGERS_SQL = f"{TOKENIZE_SQL} WHERE NOT {IS_INTEGER}"
