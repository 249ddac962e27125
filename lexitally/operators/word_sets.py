"""Exact frequent itemset mining for word pairs and triples that co-occur in a line.

Four optimizations avoid enumerating every pair and triple of every line:

* Infrequent words are dropped, and identical lines are aggregated into one weighted *basket*.
* Apriori pruning: a pair is extended only by words that form a frequent pair with both of its
  words (Agrawal and Srikant, 1994).
* Item IDs are assigned in ascending frequency order, so the most frequent words have the fewest
  candidate extensions.
* The longest baskets, up to a total weight of half the minimum support, are excluded from candidate
  generation. The rest are mined with the threshold lowered by that weight, and the excluded baskets
  are used only to complete the candidates' support counts.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.operators.joins import join_lookup
from lexitally.operators.ranking import rank_rows
from lexitally.operators.tokens import word_sequences
from lexitally.rules import TokenRules
from lexitally.session import get_shuffle_partitions
from lexitally.sources.scratch import materialize

# Baskets with more items than this may be excluded from candidate generation.
LONG_BASKET = 32


def frequent_word_sets(
    lines: DataFrame,
    rules: TokenRules,
    min_lines: int = 10,
    min_share: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Find word sets that occur in at least ``min_lines`` lines and ``min_share`` of the lines with words.

    Returns ``words``, the set in code point order joined by spaces, its size ``n``, and ``n_lines``.
    """
    line_sets = materialize(
        word_sequences(lines.select("text"), rules)
        .groupBy(
            F.array_join(F.sort_array(F.array_distinct("words")), " ").alias("words")
        )
        .agg(F.count("*").alias("n_lines"))
        .withColumn("line_set", F.monotonically_increasing_id())
    )
    total_lines = line_sets.agg(F.sum("n_lines")).first()[0] or 0
    min_support = max(min_lines, math.ceil(total_lines * min_share), 1)

    line_words = line_sets.select(
        "line_set", "n_lines", F.explode(F.split("words", " ")).alias("word")
    )
    frequent_words = _filter_by_min_support(line_words, ["word"], min_support)
    ranked_words = rank_rows(frequent_words, [F.asc("n_lines"), F.asc("word")])
    vocabulary = materialize(ranked_words.select("word", F.col("rank").alias("item")))
    baskets = materialize(_build_baskets(line_words, vocabulary))

    max_length, excluded_weight = _choose_basket_length_cutoff(
        baskets, budget=min_support // 2
    )
    is_mined = F.size("items") <= max_length
    candidates = _mine_frequent_itemsets(
        baskets.filter(is_mined), min_support - excluded_weight
    )
    if excluded_weight:
        candidates = materialize(candidates)
        candidates = candidates.unionByName(
            _match_itemsets_to_baskets(candidates, baskets.filter(~is_mined))
        )
    return _decode_itemsets(
        _filter_by_min_support(candidates, ["a", "b", "c"], min_support), vocabulary
    )


def _filter_by_min_support(
    rows: DataFrame, key: list[str], min_support: int
) -> DataFrame:
    return (
        rows.groupBy(*key)
        .agg(F.sum("n_lines").alias("n_lines"))
        .filter(F.col("n_lines") >= min_support)
    )


def _build_baskets(line_words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the distinct sorted arrays of two or more frequent ``items``, weighted by line count."""
    return (
        join_lookup(line_words, vocabulary, ["word"])
        .groupBy("line_set", "n_lines")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.sum("n_lines").alias("n_lines"))
        .withColumn("basket", F.monotonically_increasing_id())
    )


def _choose_basket_length_cutoff(baskets: DataFrame, budget: int) -> tuple[int, int]:
    """Return the maximum basket length to mine and the total weight of longer baskets (at most ``budget``)."""
    weight_by_length = baskets.groupBy(F.size("items").alias("length")).sum("n_lines")
    excluded_weight = 0
    for length, n_lines in sorted(
        weight_by_length.filter(F.col("length") > LONG_BASKET).collect(), reverse=True
    ):
        if excluded_weight + n_lines > budget:
            return length, excluded_weight
        excluded_weight += n_lines
    return LONG_BASKET, excluded_weight


def _mine_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the itemsets ``a < b <= c`` that meet ``min_support``. Pairs are encoded with ``c == b``."""
    prefixes = baskets.select("n_lines", *_explode_all_but_last("items", "a")).select(
        "n_lines", "a", _items_after_index("items")
    )
    # Repartition by item and suffix to avoid skew from long baskets and frequent words.
    prefixes = prefixes.repartition(
        get_shuffle_partitions(baskets.sparkSession), "a", "later"
    )
    pairs = materialize(
        _filter_by_min_support(
            prefixes.withColumn("b", F.explode("later")), ["a", "b"], min_support
        )
    )
    partners = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))

    extensions = F.array_intersect("later", "partners")
    pair_prefixes = (
        join_lookup(prefixes.filter(F.size("later") > 1), partners, ["a"])
        .select("n_lines", "a", extensions.alias("items"))
        .select("n_lines", "a", *_explode_all_but_last("items", "b"))
        .select("n_lines", "a", "b", _items_after_index("items"))
    )
    triples = join_lookup(pair_prefixes, partners.withColumnRenamed("a", "b"), ["b"])
    triples = _filter_by_min_support(
        triples.withColumn("c", F.explode(extensions)), ["a", "b", "c"], min_support
    )
    return pairs.withColumn("c", F.col("b")).unionByName(triples)


def _explode_all_but_last(items_col: str, name: str) -> list[Column]:
    """Return columns that explode all items but the last into rows, each with its ``index``."""
    all_but_last = F.slice(items_col, 1, F.greatest(F.size(items_col) - 1, F.lit(0)))
    return [F.col(items_col), F.posexplode(all_but_last).alias("index", name)]


def _items_after_index(items_col: str) -> Column:
    return F.slice(items_col, F.col("index") + 2, F.size(items_col)).alias("later")


def _match_itemsets_to_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return one row per itemset and basket that contains it, with the basket's weight."""
    basket_items = baskets.select("basket", "n_lines", F.explode("items").alias("a"))
    matches = join_lookup(basket_items, itemsets.drop("n_lines"), ["a"])
    for item_col in ("b", "c"):
        matches = matches.join(
            basket_items.select("basket", F.col("a").alias(item_col)),
            ["basket", item_col],
            "left_semi",
        )
    return matches.drop("basket")


def _decode_itemsets(itemsets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    return (
        itemsets.withColumn("item", F.explode(F.array_distinct(F.array("a", "b", "c"))))
        .join(vocabulary, "item")
        .groupBy("a", "b", "c", "n_lines")
        .agg(
            F.array_join(F.sort_array(F.collect_list("word")), " ").alias("words"),
            F.count("*").alias("n"),
        )
        .select("words", "n", "n_lines")
    )
