"""DuckDB SQL fragments and common table expressions shared by the ``*_SQL`` statements."""

TOKEN_PATTERN = r"'[^ \t\n\r\f]+'"
LINE_ENDING_PATTERN = r"'\r\n|\r|\n'"
IS_INTEGER = "regexp_full_match(word, '[-+]?[0-9]*')"
IS_VALID_TOKEN = f"(length(word) >= 3 AND NOT {IS_INTEGER})"
IS_STOP_WORD = "(word IN (SELECT word FROM stop_words WHERE word IS NOT NULL))"
IS_WORD = f"({IS_VALID_TOKEN} AND NOT {IS_STOP_WORD})"
DOC_LABEL = "replace(left(file_name, -4), '-', '')"
REPORT_LINE = "rank || ': ' || word || ', ' || cnt"
WRITTEN_DAY = "make_timestamp(epoch_us(written_at))::DATE"
DISTINCT_LINES = (
    "(SELECT DISTINCT file_name, folder, byte_offset, text FROM corpus_lines)"
)
DISTINCT_FILE_LABELS = "(SELECT DISTINCT * FROM file_labels)"

PATTERNS_CTE = "patterns AS (SELECT min(pos) AS pos, pattern FROM skip_patterns WHERE pattern <> '' GROUP BY pattern)"

UNPACKED_COUNTS_CTES = """
unpacked AS (
    SELECT regexp_extract(packed_key, '(?s)^(.+)#([^#]+)$', 1) AS word,
           regexp_extract(packed_key, '(?s)^(.+)#([^#]+)$', 2) AS file_name, cnt, run_id
    FROM saved_file_counts WHERE cnt > 0 AND regexp_full_match(packed_key, '(?s).+#[^#]+')
)"""

LATEST_UPDATES_CTES = f"""
latest AS (
    SELECT * FROM file_updates
    WHERE file_name IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, update_id DESC) = 1
), put_lines AS (
    SELECT file_name, unnest(regexp_split_to_array(text, {LINE_ENDING_PATTERN})) AS text
    FROM latest WHERE change_kind = 'put'
)"""


def stripped(relation: str, text_expr: str) -> str:
    """Build a subquery whose ``text`` is ``text_expr`` with each of ``patterns`` replaced by a space, in order."""
    return f"""(
    SELECT * EXCLUDE (text, ordered),
           list_reduce(ordered, lambda line, entry: regexp_replace(line, entry, ' ', 'g'), {text_expr}) AS text
    FROM (SELECT *, (SELECT coalesce(list(pattern ORDER BY pos), []) FROM patterns) AS ordered FROM {relation})
)"""


def build_word_ctes(relation: str) -> str:
    """Build the ``normalized``, ``tokens`` and ``words`` CTEs over a relation with a ``text`` column."""
    return f"""
{PATTERNS_CTE}, normalized AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_no FROM {stripped(relation, "lower(text)")}
), tokens AS (
    SELECT * EXCLUDE (text, pieces), unnest(pieces) AS word, generate_subscripts(pieces, 1) AS token_no
    FROM (SELECT *, regexp_extract_all(text, {TOKEN_PATTERN}) AS pieces FROM normalized)
), words AS (SELECT * FROM tokens WHERE {IS_WORD})"""


def build_count_subquery(relation: str, by: str = "") -> str:
    """Build a subquery that groups on the ``by`` columns and ``word``, with the row count as ``cnt``."""
    return f"(SELECT {by + ', ' if by else ''}word, count(*) AS cnt FROM {relation} GROUP BY ALL)"


def ranked(relation: str, by: str = "", k: int | None = 100) -> str:
    """Build a subquery that adds a frequency ``rank`` per ``by`` group and keeps the top ``k`` (all if ``None``)."""
    window = f"{'PARTITION BY ' + by if by else ''} ORDER BY cnt DESC, word"
    return f"(SELECT *, row_number() OVER ({window}) AS rank FROM {relation}{f' QUALIFY rank <= {k}' if k else ''})"


def report(relation: str, by: str = "") -> str:
    """Build a subquery that selects the top 100 words per ``by`` group as ``rank, word, cnt, line``."""
    return f"(SELECT {by + ', ' if by else ''}rank, word, cnt, {REPORT_LINE} AS line FROM {ranked(relation, by)})"


CORPUS_CTES = f"""{build_word_ctes("corpus_lines")},
counts AS {build_count_subquery("words")}, file_counts AS {build_count_subquery("words", "file_name")}"""
