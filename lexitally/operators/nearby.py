"""Find co-occurring words within a task's lines so that pairs can be counted before the shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_word_count(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches of lines until each has at least ``min_words`` words. The last may have fewer."""
    buffer, word_count = [], 0
    for batch in batches:
        buffer.append(batch)
        word_count += len(batch["words"].flatten())
        if word_count >= min_words:
            yield pa.concat_batches(buffer)
            buffer, word_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def find_cooccurring_pairs(
    lines: pa.ListArray, word_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the line index, lower ID and higher ID of each pair of different words at most ``window`` apart."""
    line_ids = pc.list_parent_indices(lines).to_numpy()
    pairs = []
    for offset in range(1, window + 1):
        indices = np.flatnonzero(
            (line_ids[:-offset] == line_ids[offset:])
            & (word_ids[:-offset] != word_ids[offset:])
        )
        first = word_ids[indices]
        second = word_ids[indices + offset]
        pairs.append(
            (line_ids[indices], np.minimum(first, second), np.maximum(first, second))
        )
    return tuple(map(np.concatenate, zip(*pairs, strict=True)))
