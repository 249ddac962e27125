"""Measure how the token filters, stop list and pattern list affect a corpus, to help tune them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.patterns import (
    MAX_NESTED_PATTERNS,
    build_replacement_steps,
    filter_lowercase_patterns,
    match_count,
    sequential_match_counts,
)
from lexitally.functions.text import is_integer, split_tokens
from lexitally.operators.counts import (
    count_words,
    count_words_by_document,
    most_frequent_word,
    sum_counts_where,
)
from lexitally.operators.ranking import REPORT_LENGTH, top_words
from lexitally.operators.tokens import (
    is_valid_token,
    lowercase_text,
    mark_stop_words,
    normalize_lines,
    strip_patterns,
    tokenize,
)
from lexitally.rules import PROFILES, TokenRules
from lexitally.sources.lists import distinct_patterns, pattern_positions
from lexitally.sources.scratch import materialize

# Any code point outside the Unicode categories letter, mark and number.
NON_WORD_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}]"


def token_filter_funnel(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Count lines and tokens per file, classifying tokens as ``too_short``, ``integers``, ``stopped`` or ``kept``.

    Each token is assigned to the first matching category. Files without tokens still get a row.
    """
    word = F.col("word")
    tokens = normalize_lines(lines, rules.patterns).select(
        "file_name", F.posexplode_outer(split_tokens("text")).alias("place", "word")
    )
    category = (
        F.when(F.length(word) < rules.min_length, "too_short")
        .when(F.lit(rules.drop_integers) & is_integer(word), "integers")
        .when(F.col("stopped"), "stopped")
        .when(word.isNotNull(), "kept")
    )
    categories = ["too_short", "integers", "stopped", "kept"]
    return (
        mark_stop_words(tokens, rules.stop_words)
        .withColumn("fate", category)
        .groupBy("file_name", "fate")
        .agg(
            F.count(word).alias("cnt"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_lines"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("cnt").alias("tokens"),
            *[
                sum_counts_where(F.col("fate") == name).alias(name)
                for name in categories
            ],
        )
    )


def stop_word_usage(
    lines: DataFrame, stop_words: DataFrame, rules: TokenRules
) -> DataFrame:
    """Count each stop word's list entries (``listed``), occurrences (``hits``) and the ``files`` containing it."""
    entries = (
        stop_words.dropna(subset="word")
        .groupBy("word")
        .agg(F.count("*").alias("listed"))
    )
    usage = (
        count_words_by_document(lines, rules.unfiltered())
        .join(stop_words, "word", "left_semi")
        .groupBy("word")
        .agg(F.sum("cnt").alias("hits"), F.count("*").alias("files"))
    )
    return entries.join(usage, "word", "left").fillna(0, ["hits", "files"])


def pattern_usage(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count ``matches`` and ``lines_hit`` per ``pos, pattern``, after the earlier patterns have been applied."""
    positions = pattern_positions(patterns)
    position_array = F.lit(list(positions.values())).cast("array<long>")
    usage = (
        _count_matches(lowercase_text(lines.select("text")), list(positions))
        .select(F.inline(F.arrays_zip(position_array.alias("pos"), "matches")))
        .filter(F.col("matches") > 0)
        .groupBy("pos")
        .agg(F.sum("matches").alias("matches"), F.count("*").alias("lines_hit"))
    )
    return (
        distinct_patterns(patterns)
        .join(usage, "pos", "left")
        .fillna(0, ["matches", "lines_hit"])
    )


def stop_word_candidates(file_counts: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return the words found in at least ``min_percent`` of the files, with ``files, file_share, cnt``."""
    counts = materialize(file_counts)
    total_files = counts.select("file_name").distinct().count()
    return (
        counts.groupBy("word")
        .agg(F.count("*").alias("files"), F.sum("cnt").alias("cnt"))
        .filter(F.col("files") * 100 >= total_files * min_percent)
        .select(
            "word", "files", (F.col("files") / total_files).alias("file_share"), "cnt"
        )
    )


def likely_names(
    lines: DataFrame, rules: TokenRules, min_count: int = 10, min_percent: int = 90
) -> DataFrame:
    """Return the words capitalized at least ``min_percent`` of the time, with ``cnt`` and ``capitalized``.

    Proper names and speaker headings dominate the per-file reports but say little about the language.
    ``word`` and ``cnt`` match the reports exactly. Capitalization and the most common spelling,
    ``usual_form``, come from the original-case text, with the patterns matched case-insensitively.
    """
    patterns = filter_lowercase_patterns(rules.patterns)
    case_insensitive = [
        pattern if pattern.lower() == pattern.upper() else f"(?iu){pattern}"
        for pattern in patterns
    ]
    cased_tokens = tokenize(strip_patterns(lines.select("text"), case_insensitive))
    case_stats = (
        cased_tokens.groupBy(F.col("word").alias("form"))
        .agg(F.count("*").alias("cnt"))
        .groupBy(F.lower("form").alias("word"))
        .agg(
            sum_counts_where(F.col("form") != F.lower("form")).alias("capitalized"),
            most_frequent_word("form").alias("usual_form"),
        )
    )
    frequent_words = (
        count_words(lines, rules)
        .filter(F.col("cnt") >= min_count)
        .join(case_stats, "word")
    )
    names = frequent_words.filter(
        F.col("capitalized") * 100 >= F.col("cnt") * min_percent
    )
    return names.withColumn("capitalized", F.least("capitalized", "cnt"))


def leftover_punctuation(counts: DataFrame) -> DataFrame:
    """Count occurrences and affected words for each remaining code point that is not a letter, mark or number."""
    non_word_chars = F.array_distinct(
        F.regexp_extract_all("word", F.lit(NON_WORD_CHAR_PATTERN), 0)
    )
    occurrences_per_word = F.length("word") - F.length(
        F.replace("word", "mark", F.lit(""))
    )
    return (
        counts.withColumn("mark", F.explode(non_word_chars))
        .groupBy(F.ascii("mark").cast("long").alias("code_point"))
        .agg(
            F.sum(F.col("cnt") * occurrences_per_word).alias("occurrences"),
            F.count("*").alias("distinct_words"),
            most_frequent_word().alias("top_word"),
        )
    )


def count_words_by_profile(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Count words under every profile of ``rules`` in a single scan, returning ``profile, word, cnt``.

    Each line is counted with and without pattern stripping; the filters then apply to the aggregated counts.
    """
    with_variants = strip_patterns(
        lowercase_text(lines).withColumn("whole", F.col("text")), rules.patterns
    )
    variants = F.stack(F.lit(2), F.lit(False), "whole", F.lit(True), "text")
    tokens = tokenize(with_variants.select(variants.alias("stripped", "text")))
    counts = tokens.groupBy("stripped", "word").agg(F.count("*").alias("cnt"))
    matched_profiles = F.array_compact(
        F.array(
            *[F.when(_passes_profile_filters(name, rules), name) for name in PROFILES]
        )
    )
    return mark_stop_words(counts, rules.stop_words).select(
        F.explode(matched_profiles).alias("profile"), "word", "cnt"
    )


def profile_totals(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Return one row per profile with its retained token count (``input_words``) and ``distinct_words``."""
    counts = count_words_by_profile(lines, rules)
    totals = [
        F.struct(
            F.lit(name).alias("profile"),
            sum_counts_where(F.col("profile") == name).alias("input_words"),
            F.count_if(F.col("profile") == name).alias("distinct_words"),
        )
        for name in PROFILES
    ]
    return counts.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def profile_ranks(
    lines: DataFrame, rules: TokenRules, k: int = REPORT_LENGTH
) -> DataFrame:
    """Return the words in any profile's top ``k``. ``<profile>_rank`` is null outside that profile's top ``k``."""
    top_by_profile = top_words(count_words_by_profile(lines, rules), k, by=["profile"])
    ranks = [
        F.min(F.when(F.col("profile") == name, F.col("rank"))).alias(f"{name}_rank")
        for name in PROFILES
    ]
    return top_by_profile.groupBy("word").agg(*ranks)


def _count_matches(lines: DataFrame, patterns: list[str]) -> DataFrame:
    """Return a ``matches`` array per line with each pattern's replacement count when applied in order."""
    nested_patterns = patterns[:MAX_NESTED_PATTERNS]
    remaining_patterns = patterns[MAX_NESTED_PATTERNS:]
    match_cols = [f"matches_{index}" for index in range(len(nested_patterns))]
    for name, pattern in zip(match_cols, nested_patterns, strict=True):
        (stripped_text,) = build_replacement_steps([pattern], "text", "text")
        lines = lines.withColumns(
            {name: match_count(pattern, "text"), "text": stripped_text}
        )
    matches = F.array(*match_cols).cast("array<int>")
    if remaining_patterns:
        matches = F.concat(matches, sequential_match_counts(remaining_patterns, "text"))
    return lines.select(matches.alias("matches"))


def _passes_profile_filters(profile: str, rules: TokenRules) -> Column:
    disabled_rules = PROFILES[profile]
    matches_variant = F.col("stripped") == ("patterns" not in disabled_rules)
    passes_stop_list = F.lit("stop_words" in disabled_rules) | ~F.col("stopped")
    return (
        matches_variant
        & passes_stop_list
        & is_valid_token(F.col("word"), rules.profile(profile))
    )
