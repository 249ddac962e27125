"""Deduplicate chat logs and format them as training text.

A service that logs every request stores a growing snapshot of the conversation at each turn. To drop
these snapshots, a rolling hash is computed at each turn: a conversation whose final hash matches an
earlier hash of another conversation is a prefix of it. Only hashes are shuffled to detect prefixes.

Input rows are ``conv_id, turn, role, text``. Turns are ordered by turn number, which may have gaps;
nulls sort first, and ties are broken by content hash. Duplicate rows count once. Null text is treated
as empty, a null role defaults to ``unknown``, and rows with a null id are dropped. Long turns are
never truncated, empty input produces no rows, and other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.llm.expressions import null_to_empty, prefix_scan
from lexitally.llm.frames import broadcast_if_small, write_table
from lexitally.operators.ranking import rank_rows

# Hash conversations in chunks of this many turns so that very long ones are distributed across tasks.
TURNS_PER_STRETCH = 4096

# The 128-bit rolling hash is stored in two 64-bit columns.
_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start, role, newline, text, end, newline``. Defaults to ChatML markers."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defuse(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so that content cannot inject a turn."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, n_copies`` for conversations that are not a prefix of a longer one.

    Among exact duplicates, the smallest id is kept.
    """
    prefixes = _prefix_hashes(_clean_turns(turns))
    join_keys = ["rank", *_HALVES]
    duplicate_groups = prefixes.filter("is_last").groupBy(*join_keys)
    unique_conversations = duplicate_groups.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select(*join_keys).distinct()
    return unique_conversations.join(proper_prefixes, join_keys, "left_anti").select(
        "conv_id", "n_copies"
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Deduplicate conversations and render them as ``conv_id, part, n_turns, n_copies, text, trained_spans``.

    ``trained_spans`` is the loss mask: the ``[start, end)`` range of each response, including its end
    marker, in zero-based code points. To bound row size, conversations are split into parts: turns
    numbered below ``turns_per_part`` form part 0, and so on. Concatenating the parts gives the full text.
    """
    deduplicated = write_table(deduplicate_conversations(turns))
    turn = F.struct(
        "turn",
        "digest",
        *(template.defuse(F.col(name)).alias(name) for name in ("role", "text")),
    )
    part = F.expr(f"greatest(turn, 0) div {turns_per_part}").alias("part")
    parts = (
        _clean_turns(turns)
        .join(broadcast_if_small(deduplicated), "conv_id")
        .groupBy("conv_id", part, "n_copies")
    )
    turns_by_part = parts.agg(F.sort_array(F.collect_set(turn)).alias("turns"))

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(template.start),
            turn["role"],
            F.lit("\n"),
            turn["text"],
            F.lit(f"{template.end}\n"),
        )

    def get_response_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - 1
        start = end - len(template.end) - F.length(turn["text"])
        return F.when(
            turn["role"] == template.trained_role,
            F.struct(start.alias("start"), end.alias("end")),
        )

    turn_ends = prefix_scan(F.transform("rendered", lambda text: F.length(text)))
    return turns_by_part.withColumn(
        "rendered", F.transform("turns", render_turn)
    ).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join("rendered", "").alias("text"),
        F.array_compact(F.zip_with("turns", turn_ends, get_response_span)).alias(
            "trained_spans"
        ),
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = null_to_empty(F.col("text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    content_cols = role.alias("role"), text.alias("text"), digest.alias("digest")
    return turns.select("conv_id", F.col("turn").cast("long"), *content_cols).dropna(
        subset="conv_id"
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Hash each conversation's first ``rank`` turns, returning ``conv_id, rank, high, low, is_last``.

    Each turn is hashed with its position and the results are XORed, so chunks can be combined in any order.
    """
    digests = turns.select("conv_id", "turn", "digest").distinct()
    turn_hashes = rank_rows(
        digests, [F.asc("turn"), F.asc("digest")], by=["conv_id"]
    ).select(
        "conv_id",
        "rank",
        F.expr(f"rank div {TURNS_PER_STRETCH}").alias("stretch"),
        *(F.xxhash64(F.lit(half), "rank", "digest").alias(half) for half in _HALVES),
    )
    chunks = turn_hashes.groupBy("conv_id", "stretch").agg(
        F.max("rank").alias("rank"), *(F.bit_xor(half).alias(half) for half in _HALVES)
    )
    conv_window = Window.partitionBy("conv_id")
    prior_hashes = [
        F.bit_xor(half)
        .over(conv_window.orderBy("stretch"))
        .bitwiseXOR(F.col(half))
        .alias(f"earlier_{half}")
        for half in _HALVES
    ]
    prefixes = chunks.select(
        "conv_id",
        "stretch",
        F.max("rank").over(conv_window).alias("last_rank"),
        *prior_hashes,
    )
    chunk_window = Window.partitionBy("conv_id", "stretch").orderBy("rank")
    return write_table(
        turn_hashes.join(prefixes, ["conv_id", "stretch"]).select(
            "conv_id",
            "rank",
            *(
                F.bit_xor(half)
                .over(chunk_window)
                .bitwiseXOR(F.col(f"earlier_{half}"))
                .alias(half)
                for half in _HALVES
            ),
            (F.col("rank") == F.col("last_rank")).alias("is_last"),
        )
    )
