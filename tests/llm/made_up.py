"""Test document generators. All text, including toxic content and PII, is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

SCHEMA = "doc_id long, text string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = "ba de ki lo mu na pe ri su ta vé wo".split()
VOCABULARY = _SYLLABLES + [a + b for a in _SYLLABLES for b in _SYLLABLES]
VOCABULARY += [word + syllable for word in VOCABULARY[12:] for syllable in _SYLLABLES]
_WEIGHTS = [1 / (5 + rank) for rank in range(len(VOCABULARY))]

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "id row key score label size count shard bucket lane length spans words hash piece_ids a.b".split()


def prose(chance: random.Random, words: int) -> str:
    return " ".join(chance.choices(VOCABULARY, _WEIGHTS, k=words))


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text with pipe separators, percent signs or repeated words."""
    tokens = prose(chance, words).split()
    return chance.choice(
        [
            " | ".join(tokens),
            "%%% ".join(tokens),
            " ".join(f"{word} {word}" for word in tokens),
        ]
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "  Two  SPACES, ÉTÉ été\r\nno\xa0break\x85next line ",
    "﻿\U0001f319 \x00 ▁ <s> </s> <0x41> 海の言葉",
    "a" * 20_000,
    "ho " * 5_000,
    prose(random.Random(0), 60_000),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
