"""Weak supervision labelling functions (voters) for toxicity. Each fires on a text or abstains, and may be noisy."""

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.llm.lexicons import TermIndex, term_array

# Common abusive English terms by category. Stems are four to seven letters followed by a "*" wildcard.
SEED_LEXICONS = {
    "stupidity": (
        "idiot*",
        "moron*",
        "stupid*",
        "imbecil*",
        "cretin*",
        "dumbass",
        "dimwit",
        "halfwit",
    ),
    "contempt": (
        "loser*",
        "pathetic",
        "worthless",
        "clown",
        "jerk",
        "creep",
        "coward*",
    ),
    "disgust": (
        "scum*",
        "trash",
        "disgusting",
        "filth*",
        "vermin",
        "subhuman",
        "repulsive",
    ),
    "profanity": (
        "fuck*",
        "shit",
        "shitty",
        "bullshit",
        "bitch*",
        "asshole*",
        "bastard*",
        "dickhead",
    ),
}

# Regex patterns for abusive phrases, in RE2 syntax.
SEED_PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|joke|disgrace|waste)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy) you(?:rself)?|go die|drop dead|watch your back)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]+t|b[*#@!1]+tch|a[*$]{2}hole)",
}

# Limits the histogram of vote bitmasks to 2 ** MAX_VOTERS rows, regardless of corpus size.
MAX_VOTERS = 20


class VoterEnsemble:
    """An ensemble of lexicon and regex voters. Each text's votes are encoded as a bitmask with one bit per voter."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, "two_terms", "four_terms", *patterns]
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"{len(self.names)} voters are more than {MAX_VOTERS}; merge some lexicons"
            )
        term_masks: dict[str, int] = {}
        for voter_index, terms in enumerate(lexicons.values()):
            for term in terms:
                term_masks[term] = term_masks.get(term, 0) | 1 << voter_index
        self._terms = term_array(list(term_masks))
        self._bits = np.array(list(term_masks.values()), dtype=np.int64)
        self._lexicon_count = len(lexicons)
        self._patterns = list(patterns.values())

    def vote(self, texts: pa.Array, index: TermIndex | None = None) -> pa.Array:
        """Return each text's vote bitmask, treating nulls as empty. Pass ``index`` to reuse an index of ``texts``."""
        row_indices, term_indices = (index or TermIndex(texts)).find(self._terms)
        votes = np.zeros(len(texts), dtype=np.int64)
        np.bitwise_or.at(votes, row_indices, self._bits[term_indices])
        term_counts = np.bincount(row_indices, minlength=len(texts))
        matches = (
            pc.match_substring_regex(texts.fill_null(""), pattern)
            for pattern in self._patterns
        )
        for voter_index, fired in enumerate(
            [term_counts >= 2, term_counts >= 4, *matches], start=self._lexicon_count
        ):
            votes |= np.asarray(fired).astype(np.int64) << voter_index
        return pa.array(votes)


def split_into_lexicons(
    terms: Sequence[str], buckets_per_kind: int = 4
) -> dict[str, list[str]]:
    """Hash-partition mined terms into word and stem lexicons, so agreement between lexicons provides a signal."""
    lexicons: dict[str, list[str]] = {}
    for term in terms:
        kind = "stems" if term.endswith("*") else "words"
        lexicons.setdefault(
            f"mined_{kind}_{zlib.crc32(term.encode()) % buckets_per_kind}", []
        ).append(term)
    return dict(sorted(lexicons.items()))
