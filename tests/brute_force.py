"""Pure Python reference implementation of the counting rules, used to verify Spark's results."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from functools import cache

import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_patterns(data_dir: str) -> list[str]:
    rows = sorted(table(data_dir, "skip_patterns"), key=lambda row: row["pos"])
    return list(dict.fromkeys(row["pattern"] for row in rows if row["pattern"]))


def read_stop_words(data_dir: str) -> set[str]:
    return {row["word"] for row in table(data_dir, "stop_words")}


def words(
    text: str | None,
    patterns: Sequence[str] = (),
    stop_words: Collection[str] = (),
    shaped=True,
) -> list[str]:
    text = (text or "").lower()
    for pattern in patterns:
        text = re.sub(pattern, " ", text)
    return [
        token
        for token in re.findall("[^ \t\n\r\f]+", text)
        if token not in stop_words
        and not (shaped and (len(token) < 3 or re.fullmatch("[-+]?[0-9]*", token)))
    ]


@cache
def corpus(data_dir: str) -> list[dict]:
    """Return the ``corpus_lines`` rows with an added ``words`` field, tokenized with all filters enabled."""
    patterns = read_patterns(data_dir)
    stop_words = read_stop_words(data_dir)
    return [
        row | {"words": words(row["text"], patterns, stop_words)}
        for row in table(data_dir, "corpus_lines")
    ]


def word_counts(data_dir: str) -> Counter:
    return Counter(word for row in corpus(data_dir) for word in row["words"])


def counts_by(data_dir: str, group_col: str) -> dict[str, Counter]:
    counts_by_group = defaultdict(Counter)
    for row in corpus(data_dir):
        counts_by_group[row[group_col]].update(row["words"])
    return {group: counts for group, counts in counts_by_group.items() if counts}


def labels(data_dir: str, column: str) -> dict[str, str]:
    return {
        row["file_name"]: row[column]
        for row in table(data_dir, "file_labels")
        if row[column] is not None
    }


def read_raw_file_lines(data_dir: str) -> list[tuple[str, str]]:
    """Return the file name and text of every line in the top-level, non-hidden files of ``raw_files``."""
    return [
        (row["file_path"], line.decode(errors="replace"))
        for row in table(data_dir, "raw_files")
        if "/" not in row["file_path"] and row["file_path"][0] not in "_."
        for line in row["raw_bytes"].removeprefix(b"\xef\xbb\xbf").splitlines()
    ]


def top(counts: Counter, k: int = 100) -> list[tuple[str, int]]:
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:k]


def report(counts: Counter) -> list[tuple]:
    return [
        (rank, word, count, f"{rank}: {word}, {count}")
        for rank, (word, count) in enumerate(top(counts), 1)
    ]
