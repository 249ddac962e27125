"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021) using only built-in Spark functions. One third
of the labelled documents is used to fit an initial cutoff for each rule. The rest is a holdout set: in
each stratum, the cutoffs are relaxed together until an exact binomial test shows that the false
rejection rate is within the target. The relaxation levels are nested, so fixed-sequence testing applies
and needs no multiple-testing correction; a Bonferroni correction is applied across strata.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.examples import get_consistent_labels
from lexitally.llm.expressions import let, null_to_empty, split_words
from lexitally.llm.frames import broadcast_if_small, write_table

# Documents with fewer words or a higher percentage of repeated words fail regardless of calibration.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule limits a ratio, defined by its (numerator, denominator) columns.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_phrases": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutter_words", "n_words"),
}

# Ratios and relaxation levels are quantised to this many steps, which bounds window partition sizes.
STEPS = 1000


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``.

    Applies to documents that pass the two fixed limits, and assumes the labelled ones are a random sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                f"need 0 < false_rejection < 1 and 0.5 < confidence < 1, got {self}"
            )


def compute_text_metrics(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Return ``id``, ``stratum``, the counts used by the rules, and ``base_failed`` for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` counts words
    in trigrams that occur more than once, and ``n_stutter_words`` counts words equal to the previous word.
    Words and trigrams are compared as 64-bit hashes. Null text is treated as empty.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = docs.select(id_col, stratum_col, null_to_empty(F.col(text_col))).toDF(
        "id", "stratum", "text"
    )
    parsed = df.withColumns(
        {
            "words": F.transform(split_words(text), lambda word: F.xxhash64(word)),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.regexp_replace(text, r"\s+", "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": F.size(lines),
        "n_non_letters": F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")),
        "n_stutter_words": F.size(
            F.filter(words, lambda word, index: word == F.get(words, index - 1))
        ),
    }
    metrics = parsed.select(
        "id",
        "stratum",
        *(value.cast("long").alias(name) for name, value in counts.items()),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Calibrate cutoffs from ``compute_text_metrics`` output and an ``id, label`` table, where 1 means good.

    Returns one row per stratum with enough good holdout documents: ``stratum``, ``cutoffs`` (a
    map from rule to maximum ratio), ``holdout_size`` and ``allowed_rejections``. Rules that do not
    separate bad documents from good ones are omitted from the map.
    """
    labelled = metrics.filter(~F.col("base_failed")).join(labels, "id")
    # Deduplicate, since duplicate rows are not independent samples.
    ratios = labelled.groupBy("id", "stratum", (F.col("label") == 1).alias("good")).agg(
        *(F.max(_rule_ratio(rule)).alias(rule) for rule in RULES)
    )
    ratios = write_table(
        ratios.withColumn("held_out", F.pmod(F.xxhash64("id"), F.lit(3)) > 0)
    )
    proposed = _propose_cutoffs(ratios.filter(~F.col("held_out")))

    # Find the lowest relaxation level at which a document passes all rules. At STEPS, every cutoff is 1.
    required_levels = [
        F.floor(STEPS * (F.col(rule) - cutoff) / (1 - cutoff)) + 1
        for rule, cutoff in proposed.items()
    ]
    level = F.array_max(F.array(F.lit(0), *required_levels)).alias("level")
    level_counts = write_table(
        ratios.filter(F.col("held_out") & F.col("good"))
        .groupBy("stratum", level)
        .count()
    )
    alpha_per_stratum = (1 - guarantee.confidence) / max(
        1, level_counts.select("stratum").distinct().count()
    )

    stratum_window = Window.partitionBy("stratum").orderBy(F.desc("level"))
    tests = level_counts.withColumn(
        "rejected", F.sum("count").over(stratum_window) - F.col("count")
    )
    strata = tests.groupBy("stratum").agg(
        F.sum("count").alias("holdout_size"),
        F.collect_list(F.struct("level", "rejected")).alias("tests"),
    )
    max_rejections = allowed_failures(
        F.col("holdout_size"), guarantee.false_rejection, alpha_per_stratum
    )
    passed_tests = F.filter(
        "tests", lambda test: test["rejected"] <= F.col("allowed_rejections")
    )
    calibrated = strata.withColumn("allowed_rejections", max_rejections).withColumn(
        "level", F.array_min(passed_tests)["level"]
    )
    relaxed = [
        cutoff + (1 - cutoff) * F.col("level") / STEPS for cutoff in proposed.values()
    ]
    cutoffs = F.map_from_arrays(
        F.lit(list(proposed)).cast("array<string>"),
        F.array(*relaxed).cast("array<double>"),
    )
    return calibrated.dropna(subset="level").select(
        "stratum", cutoffs.alias("cutoffs"), "holdout_size", "allowed_rejections"
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``kept``, ``broken_rules`` and ``calibrated`` to the output of ``compute_text_metrics``."""
    cutoff_lookup = write_table(
        cutoffs.select(F.col("stratum").alias("certified"), "cutoffs")
    )
    joined = metrics.join(
        broadcast_if_small(cutoff_lookup),
        F.col("stratum").eqNullSafe(F.col("certified")),
        "left",
    )
    rule_checks = [
        F.when(_rule_ratio(rule) > F.try_element_at("cutoffs", F.lit(rule)), rule)
        for rule in RULES
    ]
    violations = F.array_compact(F.array(*rule_checks))
    return joined.select(
        *metrics.columns,
        (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
        F.col("cutoffs").isNotNull().alias("calibrated"),
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """Compute metrics, then calibrate and apply cutoffs, reading the texts once. Returns one row per input row.

    Null or empty text has no words and fails. Null is treated as its own stratum. A stratum with
    too few labels to meet the guarantee is not ``calibrated``, and only the fixed limits apply to it.
    Null and conflicting labels are ignored. A ratio equal to its cutoff passes. Long texts are not
    truncated. Rows with a null or duplicate id are evaluated normally but add no calibration samples.
    Empty input gives empty output. Other columns are dropped.
    """
    metrics = write_table(
        compute_text_metrics(
            docs, id_col=id_col, text_col=text_col, stratum_col=stratum_col
        )
    )
    cutoffs = calibrate_cutoffs(
        metrics, get_consistent_labels(labels, id_col, label_col), guarantee
    )
    return apply_cutoffs(metrics, cutoffs).withColumnRenamed("id", id_col)


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1; ``alpha`` must be below 0.5.

    Up to that many failures, the exact (Clopper-Pearson) upper bound on the failure rate is at most ``rate``.
    """

    def make_state(log_pmf: Column, log_cdf: Column, allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"),
            log_cdf.alias("log_sum"),
            allowed.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["log_term"] + F.log((trials - k) / (k + 1) * (rate / (1 - rate)))
        log_cdf = acc["log_sum"] + F.log1p(F.exp(log_pmf - acc["log_sum"]))
        return make_state(
            log_pmf,
            log_cdf,
            F.when(acc["log_sum"] <= math.log(alpha), k).otherwise(acc["allowed"]),
        )

    log_pmf_zero = trials * math.log1p(-rate)
    failure_counts = F.sequence(F.lit(0), F.floor(trials * rate))
    return F.aggregate(
        failure_counts, make_state(log_pmf_zero, log_pmf_zero, F.lit(-1)), add_term
    )["allowed"]


def _rule_ratio(rule: str) -> Column:
    numerator_col, denominator_col = RULES[rule]
    return F.col(numerator_col) / F.greatest(denominator_col, F.lit(1))


def _repeated_words(words: Column) -> Column:
    """Count words in duplicate trigrams. Sorting makes duplicates adjacent, so this takes O(n log n) time."""

    def hash_trigram(word: Column, index: Column) -> Column:
        return F.struct(
            F.xxhash64(word, words[index + 1], words[index + 2]).alias("hash"),
            index.alias("place"),
        )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_trigrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (prev_hash == trigram["hash"]) | (next_hash == trigram["hash"])

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate)["place"],
            lambda start: F.sequence(start, start + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.sort_array(F.transform(first_words, hash_trigram)), count_covered_words
    )


def _propose_cutoffs(ratios: DataFrame) -> dict[str, float]:
    """Return the minimum-error cutoff for each rule with positive gain, midway between two observed ratios."""
    unpivoted = ratios.unpivot("good", list(RULES), "rule", "share")
    step_gains = unpivoted.groupBy(
        "rule", F.round(F.col("share") * STEPS).alias("step")
    ).agg(F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("gain"))
    rule_window = Window.partitionBy("rule").orderBy(F.desc("step"))
    candidates = step_gains.select(
        "rule",
        F.sum("gain").over(rule_window).alias("gain"),
        ((F.col("step") + F.lead("step").over(rule_window)) / (2 * STEPS)).alias(
            "cutoff"
        ),
    )
    valid_candidates = candidates.dropna().filter(F.col("gain") > 0)
    return dict(
        sorted(
            valid_candidates.groupBy("rule")
            .agg(F.max(F.struct("gain", "cutoff"))["cutoff"])
            .collect()
        )
    )
