"""Configuration for text normalization and token filtering."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

StopWords = Collection[str] | DataFrame

# Overrides that disable specific rules for each named profile.
PROFILES = {
    "clean": {},
    "coded_document": {"min_length": 1, "drop_integers": False},
    "coded_corpus": {"stop_words": ()},
    "published": {"patterns": (), "stop_words": ()},
}


@dataclass(frozen=True)
class TokenRules:
    """Rules for tokenizing a line: lowercase it, replace ``patterns`` with spaces, split it, then filter.

    Attributes:
        patterns: Java regular expressions, applied in order to the lowercased line. Each match
            is replaced with one space. Empty and duplicate entries are ignored.
        stop_words: Words to drop, matched exactly as given. For a list too large to fit in memory,
            pass a DataFrame with a ``word`` column.
        min_length: Minimum token length in code points. Shorter tokens are dropped.
        drop_integers: Whether to drop tokens made of an optional sign and ASCII digits.
    """

    patterns: Sequence[str] = ()
    stop_words: StopWords = frozenset()
    min_length: int = 3
    drop_integers: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.patterns, str) or isinstance(self.stop_words, str):
            raise TypeError(
                "patterns and stop_words are collections of strings, not single strings"
            )
        if self.min_length < 1:
            raise ValueError(f"min_length must be at least 1, got {self.min_length}")
        object.__setattr__(
            self, "patterns", tuple(dict.fromkeys(filter(None, self.patterns)))
        )
        if not isinstance(self.stop_words, DataFrame):
            object.__setattr__(
                self, "stop_words", frozenset(filter(None, self.stop_words))
            )

    def profile(self, name: str) -> Self:
        """Return a copy of these rules with the named profile's overrides applied.

        * ``clean`` applies all rules.
        * ``coded_document`` keeps short tokens and integers.
        * ``coded_corpus`` keeps stop words.
        * ``published`` clears ``patterns`` and ``stop_words``, keeping punctuation and stop words.
        """
        if name not in PROFILES:
            raise ValueError(
                f"unknown profile {name!r}; choose from {', '.join(PROFILES)}"
            )
        return replace(self, **PROFILES[name])

    def unfiltered(self) -> Self:
        """Return a copy with the same patterns and all token filters disabled."""
        return replace(self, stop_words=(), min_length=1, drop_integers=False)
