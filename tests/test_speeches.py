"""Test speaker attribution for the lines of a play."""

import pytest

from lexitally.operators.speeches import extract_speech_lines
from tests.helpers import create_df, line, collect_sorted


@pytest.mark.parametrize("is_large", [False, True])
def test_speaker_is_forward_filled_across_blocks_and_stage_directions(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    text_by_offset = {
        0: "a prologue without a speaker",
        20: "OLD ÉMILE\tfirst",
        40: "\t[Exit]",
        70: "next block",
        9000: "next section",
        9010: "Mixed Case\tis no heading",
        9020: "TWO  SPACES\tneither",
        9030: "ANNA\t",
        9035: None,
        2**33: "far on",
    }
    rows = [line(text, offset=offset) for offset, text in text_by_offset.items()]
    other_file_rows = [
        line("another file", "b.txt", 100),
        ("a.txt", "annex", *line("another folder", offset=100)[2:]),
    ]

    assert collect_sorted(
        extract_speech_lines(
            create_df(spark, rows * 2 + other_file_rows, "corpus_lines")
        ).drop("file_name")
    ) == [
        ("ANNA", ""),
        ("ANNA", "far on"),
        ("OLD ÉMILE", "Mixed Case\tis no heading"),
        ("OLD ÉMILE", "TWO  SPACES\tneither"),
        ("OLD ÉMILE", "first"),
        ("OLD ÉMILE", "next block"),
        ("OLD ÉMILE", "next section"),
    ]
