r"""Replace the matches of an ordered list of regular expressions with spaces.

Running every regex on every line would dominate word count runtime. Two optimizations produce the
same output about five times faster. Patterns that only match literals, such as ``\.`` or ``[;:]``,
use plain string replacement, and a pattern is skipped for lines that lack a character it requires.
Only simple pattern forms are optimized; all others run unchanged.
"""

import re
import string
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.sql_text import (
    quote_identifier,
    string_array_sql,
    string_literal,
)

# With at least this many ASCII characters, one character class pass is faster than a search per character.
MIN_CHAR_CLASS_SIZE = 10
# Pre-checking a line for more characters than this costs as much as running the regex.
MAX_TRIGGERS = 8
# Each pattern increases query plan depth. Patterns beyond this limit are applied in a slower loop.
MAX_NESTED_PATTERNS = 64

_ESCAPED_PUNCTUATION = r"\\[!-/:-@\[-`{-~]"
_CHARACTER = rf"(?:{_ESCAPED_PUNCTUATION}|[^\\^$.|?*+()\[\]{{}}])"
_LITERAL_CHAR_CLASS = rf"\[(?:{_ESCAPED_PUNCTUATION}|&(?!&)|[^\\^&\[\]-])+\]"
_OTHER_ATOM = r"(?:\[(?:\w-\w)+\]|\\[dDsSwWb]|[.^$])"
_QUANTIFIED_ATOM = rf"({_CHARACTER}|{_LITERAL_CHAR_CLASS}|{_OTHER_ATOM})(?:([?*+]|\{{[0-9]+(?:,[0-9]*)?\}})[?+]?)?"
_NEVER_PUNCTUATION_OR_SPACE = r"\[(?:0-9|a-z|A-Z)+\]|\\d|[$^]"


def validate_patterns(patterns: Iterable[str]) -> None:
    """Raise ``ValueError`` naming the first pattern that is not a valid Java regular expression."""
    for pattern in patterns:
        _validate_pattern(pattern)


def filter_lowercase_patterns(patterns: Sequence[str]) -> list[str]:
    """Validate the patterns and drop those known to require uppercase, as they cannot match lowercased text."""
    validate_patterns(patterns)
    uppercase_regex = re.compile(r"[A-Z]|\[A-Z\]")
    return [
        pattern
        for pattern in patterns
        if not any(map(uppercase_regex.fullmatch, _required_atoms(pattern)))
    ]


def defer_punctuation(patterns: Sequence[str]) -> tuple[Sequence[str], str]:
    """Return the patterns that must run before tokenization, and the punctuation to use as token separators.

    This produces the same tokens while scanning each line once for all deferred punctuation. A pattern can
    be deferred if it only replaces ASCII punctuation that no later pattern can distinguish from a space.
    """
    validate_patterns(patterns)
    before_split, deferred = [], set()
    for pattern in reversed(_drop_shadowed_patterns(patterns)):
        chars = _replaced_characters(pattern)
        if (
            chars
            and chars <= set(string.punctuation)
            and all(_never_matches_separators(later, chars) for later in before_split)
        ):
            deferred |= chars
        else:
            before_split.insert(0, pattern)
    return (
        (before_split, "".join(sorted(deferred)))
        if len(deferred) >= MIN_CHAR_CLASS_SIZE
        else (patterns, "")
    )


def build_replacement_steps(
    patterns: Sequence[str], text_col: str, original_col: str
) -> list[Column]:
    """Build expressions that replace each match with a space when assigned to ``text_col`` in order.

    ``original_col`` holds the text before the first step. Replacements only insert spaces, so any
    other character missing from the original text is also missing at every step.
    """
    text_col, original_col = quote_identifier(text_col), quote_identifier(original_col)
    nested = patterns[:MAX_NESTED_PATTERNS]
    looped = patterns[MAX_NESTED_PATTERNS:]
    steps = [text_col]
    for is_single_char, group in groupby(
        nested, key=lambda pattern: bool(_parse_single_characters(pattern))
    ):
        if is_single_char:
            steps[-1] = replace_chars_with_space_sql(
                steps[-1], "".join(map(_parse_single_characters, group)), original_col
            )
            continue
        for pattern in group:
            if re.fullmatch(f"{_CHARACTER}+", pattern):
                steps[-1] = _replace_with_space_sql(
                    steps[-1], _unescape(pattern), original_col
                )
            else:
                replace_sql = (
                    f"regexp_replace({text_col}, {string_literal(pattern)}, ' ')"
                )
                steps.append(
                    f"if({_may_match_sql(pattern, original_col)}, {replace_sql}, {text_col})"
                )
    if looped:
        steps.append(
            f"aggregate({string_array_sql(looped)}, {text_col}, (line, entry) -> regexp_replace(line, entry, ' '))"
        )
    return [F.expr(step) for step in steps if step != text_col]


def match_count(pattern: str, text_col: str) -> Column:
    """Count non-overlapping matches in ``text_col``. Null text yields 0 or null."""
    text_col = quote_identifier(text_col)
    return F.expr(
        f"if({_may_match_sql(pattern, text_col)}, regexp_count({text_col}, {string_literal(pattern)}), 0)"
    )


def sequential_match_counts(patterns: Sequence[str], text_col: str) -> Column:
    """Count each pattern's matches in ``text_col`` after replacing the matches of all preceding patterns."""

    def apply_pattern(state: Column, pattern: Column) -> Column:
        counts = F.array_append(state["counts"], F.regexp_count(state["text"], pattern))
        return F.struct(
            F.regexp_replace(state["text"], pattern, " ").alias("text"),
            counts.alias("counts"),
        )

    initial_state = F.struct(
        F.col(text_col).alias("text"), F.array().cast("array<int>").alias("counts")
    )
    return F.aggregate(
        F.expr(string_array_sql(patterns)), initial_state, apply_pattern
    )["counts"]


def replace_chars_with_space_sql(text_sql: str, chars: str, original_sql: str) -> str:
    """Build SQL replacing each of ``chars`` with a space in ``text_sql``, which derives from ``original_sql``."""
    ascii_chars = [char for char in chars if char.isascii()]
    if len(ascii_chars) >= MIN_CHAR_CLASS_SIZE:
        escaped_chars = "".join(rf"\x{ord(char):02x}" for char in ascii_chars)
        text_sql = (
            f"regexp_replace({text_sql}, {string_literal(f'[{escaped_chars}]')}, ' ')"
        )
        chars = "".join(char for char in chars if not char.isascii())
    for char in chars:
        text_sql = _replace_with_space_sql(text_sql, char, original_sql)
    return text_sql


def _replace_with_space_sql(text_sql: str, target: str, original_sql: str) -> str:
    search_sql = string_literal(target)
    if " " not in target:
        # An empty search string short-circuits replace(), and this form references text_sql only once.
        search_sql = f"if(contains({original_sql}, {search_sql}), {search_sql}, '')"
    return f"replace({text_sql}, {search_sql}, ' ')"


def _may_match_sql(pattern: str, original_sql: str) -> str:
    char_sets = map(_parse_single_characters, _required_atoms(pattern))
    triggers = min(
        (chars for chars in char_sets if chars and " " not in chars),
        key=len,
        default="",
    )
    if not 0 < len(triggers) <= MAX_TRIGGERS:
        return "true"
    return " OR ".join(
        f"contains({original_sql}, {string_literal(trigger)})" for trigger in triggers
    )


def _drop_shadowed_patterns(patterns: Sequence[str]) -> list[str]:
    """Drop patterns known to require a character that earlier patterns have already replaced."""
    reachable, replaced_chars = [], set()
    for pattern in patterns:
        if not any(
            chars and set(chars) <= replaced_chars
            for chars in map(_parse_single_characters, _required_atoms(pattern))
        ):
            reachable.append(pattern)
            replaced_chars |= _replaced_characters(pattern) - {" "}
    return reachable


def _replaced_characters(pattern: str) -> set[str]:
    """Return the characters always replaced by a pattern of the form ``a``, ``a|b``, ``[ab]`` or ``[ab]+``."""
    return set(
        _parse_single_characters(pattern)
        or _parse_single_characters(pattern.removesuffix("+"))
    )


def _never_matches_separators(pattern: str, punctuation: set[str]) -> bool:
    """Return whether the pattern is known never to match a space or any character in ``punctuation``."""
    return bool(_required_atoms(pattern)) and all(
        (
            (punctuation | {" "}).isdisjoint(chars)
            if (chars := _parse_single_characters(atom))
            else re.fullmatch(_NEVER_PUNCTUATION_OR_SPACE, atom)
        )
        for atom, _ in re.findall(_QUANTIFIED_ATOM, pattern)
    )


def _required_atoms(pattern: str) -> list[str]:
    """Return the atoms required by every match, or an empty list for patterns with groups or alternation."""
    if re.sub(_QUANTIFIED_ATOM, "", pattern):
        return []
    return [
        atom
        for atom, quantifier in re.findall(_QUANTIFIED_ATOM, pattern)
        if not quantifier.startswith(("?", "*", "{0"))
    ]


def _parse_single_characters(pattern: str) -> str:
    """Return the characters of a pattern of the form ``a``, ``a|b`` or ``[ab]``, otherwise an empty string."""
    if re.fullmatch(rf"{_CHARACTER}(?:\|{_CHARACTER})*", pattern):
        return _unescape("".join(re.findall(_CHARACTER, pattern)))
    if re.fullmatch(_LITERAL_CHAR_CLASS, pattern):
        return _unescape(pattern[1:-1])
    return ""


def _unescape(source: str) -> str:
    return re.sub(r"\\(.)", r"\1", source)


@cache
def _validate_pattern(pattern: str) -> None:
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise ValueError(f"pattern '{pattern}' does not compile: {error}") from None
