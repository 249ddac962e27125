"""Word usage trends over time. Days and weeks are derived from ``written_at`` in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.arithmetic import exact_product
from lexitally.functions.dates import utc_day, utc_week_start
from lexitally.operators.counts import count_words
from lexitally.operators.ranking import REPORT_LENGTH, rank_words
from lexitally.rules import TokenRules
from lexitally.sources.scratch import materialize

# Length of the lookback window used as the baseline for burst detection.
BURST_HISTORY_DAYS = 7


def count_words_by_day(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Count words per day, as ``day, word, cnt``. Lines with a null timestamp are excluded."""
    dated_lines = lines.filter(F.col("written_at").isNotNull())
    return count_words(
        dated_lines.withColumn("day", utc_day(F.col("written_at"))), rules, by=["day"]
    )


def count_words_by_week(lines: DataFrame, rules: TokenRules) -> DataFrame:
    """Count words per week starting Monday, as ``week_start, word, cnt``. Lines with a null timestamp are excluded."""
    dated_lines = lines.filter(F.col("written_at").isNotNull())
    weekly_lines = dated_lines.withColumn(
        "week_start", utc_week_start(F.col("written_at"))
    )
    return count_words(weekly_lines, rules, by=["week_start"])


def weekly_rank_changes(weekly_counts: DataFrame, k: int = REPORT_LENGTH) -> DataFrame:
    """Return each week's top ``k`` words, with ``prev_rank`` and ``prev_cnt`` from the previous week's full ranking."""
    join_keys = ["week_start", "word"]
    ranked = rank_words(weekly_counts, by=["week_start"])
    top_k = ranked.filter(F.col("rank") <= k)
    prev_week = ranked.select(
        F.date_add("week_start", 7).alias("week_start"),
        "word",
        F.col("rank").alias("prev_rank"),
        F.col("cnt").alias("prev_cnt"),
    )
    # The broadcast side has at most k rows per calendar week.
    prev_week_matches = prev_week.join(F.broadcast(top_k), join_keys, "left_semi")
    return top_k.join(prev_week_matches, join_keys, "left").select(
        "week_start",
        "rank",
        "word",
        "cnt",
        "prev_rank",
        F.coalesce("prev_cnt", F.lit(0)).alias("prev_cnt"),
    )


def vocabulary_growth(daily_counts: DataFrame) -> DataFrame:
    """Compute ``words``, ``distinct_words`` and ``new_words`` per day, with running token and vocabulary totals."""
    counts = materialize(daily_counts)
    daily_totals = counts.groupBy("day").agg(
        F.sum("cnt").alias("words"), F.count("*").alias("distinct_words")
    )
    first_seen = counts.groupBy("word").agg(F.min("day").alias("day"))
    new_word_counts = first_seen.groupBy("day").agg(F.count("*").alias("new_words"))
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("day")
    return (
        daily_totals.join(new_word_counts, "day", "left")
        .fillna({"new_words": 0})
        .withColumns(
            {
                "total_words": F.sum("words").over(cumulative_window),
                "vocabulary": F.sum("new_words").over(cumulative_window),
            }
        )
    )


def word_bursts(
    daily_counts: DataFrame, min_count: int = 10, min_ratio: int = 5
) -> DataFrame:
    """Find days on which a word's relative frequency is at least ``min_ratio`` times that of the preceding week.

    The prior count uses add-one smoothing, so a burst requires some history to compare against.
    """
    lookback_window = Window.orderBy(F.unix_date("day")).rangeBetween(
        -BURST_HISTORY_DAYS, -1
    )
    # One row per calendar day, which bounds the size of both the window and the broadcast.
    daily_totals = (
        daily_counts.groupBy("day")
        .agg(F.sum("cnt").alias("day_total"))
        .withColumn(
            "prior_total",
            F.coalesce(F.sum("day_total").over(lookback_window), F.lit(0)),
        )
    )
    prior_count = F.coalesce(
        F.sum("cnt").over(lookback_window.partitionBy("word")), F.lit(0)
    )
    observed = exact_product(F.col("cnt"), F.col("prior_total"))
    threshold = exact_product(min_ratio * (F.col("prior_cnt") + 1), F.col("day_total"))
    return (
        daily_counts.withColumn("prior_cnt", prior_count)
        .filter(F.col("cnt") >= min_count)
        .join(F.broadcast(daily_totals), "day")
        .filter(observed >= threshold)
        .select("day", "word", "cnt", "day_total", "prior_cnt", "prior_total")
    )
