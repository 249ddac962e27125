"""Operators for splitting plays into speeches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators import phrases
from lexitally.operators.tokens import block_key, group_lines_by_block
from lexitally.sources.scratch import materialize

# A heading is the speaker's name in uppercase, followed by a tab.
SPEAKER_HEADING_PATTERN = r"\A(\p{Lu}++(?: \p{Lu}++)*+)\t"
STAGE_DIRECTION_PREFIX = "\t["


def extract_speech_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_name, speaker, text`` for each speech line, with the heading stripped.

    Redelivered lines are deduplicated. The speaker is forward-filled from the latest heading at or before
    each line in its file. Lines before the first heading are dropped, as are stage directions, which do
    not end a speech. Each block is joined with its starting speaker, so a whole file never has to be
    shuffled into one partition.
    """
    blocks = group_lines_by_block(lines).join(_get_block_start_speakers(lines), "block")
    parsed_lines = blocks.select("block", "opening", F.inline("lines")).withColumn(
        "heading", _extract_speaker()
    )
    latest_heading = F.last("heading", ignorenulls=True).over(
        Window.partitionBy("block").orderBy("byte_offset")
    )
    speech_lines = parsed_lines.withColumn(
        "speaker", F.coalesce(latest_heading, "opening")
    ).dropna(subset="speaker")
    text = F.coalesce(F.substr("text", F.length("heading") + 2), "text").alias("text")
    return speech_lines.filter(
        ~F.col("text").startswith(STAGE_DIRECTION_PREFIX)
    ).select("block.file_name", "speaker", text)


def _extract_speaker() -> Column:
    return F.nullif(F.regexp_extract("text", SPEAKER_HEADING_PATTERN, 1), F.lit(""))


def _get_block_start_speakers(lines: DataFrame) -> DataFrame:
    """Return the last speaker before each block, as ``block, opening``.

    Speakers are forward-filled within sections and then across sections.
    """

    def get_previous_heading(order_col: str, *partition_cols: str) -> Column:
        return F.max("last").over(
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    headings = lines.select(
        block_key().alias("block"), "byte_offset", _extract_speaker().alias("speaker")
    )
    last_heading = F.max(
        F.when(F.col("speaker").isNotNull(), F.struct("byte_offset", "speaker"))
    ).alias("last")
    section = F.shiftright("block.number", phrases.SECTION_BITS).alias("section")
    blocks = materialize(
        headings.groupBy("block")
        .agg(last_heading)
        .select("block", "block.*", section, "last")
    )

    file_key = "file_name", "folder"
    sections = blocks.groupBy(*file_key, "section").agg(F.max("last").alias("last"))
    section_start_headings = sections.select(
        *file_key,
        "section",
        get_previous_heading("section", *file_key).alias("inherited")
    )
    start_speaker = F.coalesce(
        get_previous_heading("number", *file_key, "section"), "inherited"
    )["speaker"]
    return blocks.join(section_start_headings, [*file_key, "section"], "left").select(
        "block", start_speaker.alias("opening")
    )
