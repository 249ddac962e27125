"""Match lexicon terms in texts and mine lexicons from labelled texts.

A term is a lowercased word, or a stem such as ``idio*`` that matches every word with that prefix.
Stems let a few examples cover a word's inflections. Words are split on whitespace and ASCII punctuation.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.arrays import (
    binary_array,
    to_byte_buffer,
    find_runs,
    iter_row_slices,
    wrap_texts,
)

STEM_LENGTHS = (4, 5, 6, 7)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class TermIndex:
    """Index of the terms in a batch of texts. Each distinct word is lowercased and stemmed only once."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(texts)
        cleaned_bytes = np.frombuffer(
            data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
        )
        word_lists = pc.ascii_split_whitespace(
            binary_array(cleaned_bytes, offsets).view(pa.large_string())
        )
        words = word_lists.flatten().dictionary_encode()
        self._rows = word_lists.value_parent_indices().to_numpy()
        self._words = words.indices.to_numpy()

        lowercased = pc.utf8_lower(words.dictionary)
        lengths = pc.utf8_length(lowercased)
        self._forms = [pc.if_else(pc.greater(lengths, 0), lowercased, None)]
        for length in STEM_LENGTHS:
            stems = wrap_texts(pc.utf8_slice_codeunits(lowercased, 0, length), "", "*")
            self._forms.append(
                pc.if_else(pc.greater_equal(lengths, length), stems, None)
            )

    def all_terms(self) -> pa.Array:
        """Return the distinct terms in the batch."""
        return pa.concat_arrays(self._forms).drop_null().unique()

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text, term) matches for ``terms`` as two parallel index arrays."""
        pairs = []
        for forms in self._forms:
            word_to_term = pc.index_in(forms, terms).fill_null(-1).to_numpy()
            hits = np.flatnonzero((word_to_term >= 0)[self._words])
            pairs.append(self._rows[hits] << 32 | word_to_term[self._words[hits]])
        sorted_pairs = np.sort(np.concatenate(pairs))
        distinct_pairs = sorted_pairs[find_runs(sorted_pairs)[0]]
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF


def term_array(terms: list[str]) -> pa.Array:
    """Convert a list of distinct terms to the Arrow array that ``TermIndex.find`` expects."""
    return pa.array(terms, pa.large_string())


def mine_terms(
    examples: DataFrame, max_terms: int, min_precision: float = 0.5, z: float = 2.0
) -> list[str]:
    """Return the terms most predictive of ``label`` in ``text, label`` rows, best first. Labels may be probabilities.

    A term qualifies if the Wilson lower bound of its precision, at ``z`` standard deviations, is at
    least ``min_precision`` and at least the midpoint between the base rate (the mean label) and 1.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], 2**21):
                index = TermIndex(batch["text"][row_slice])
                terms = index.all_terms()
                text_indices, term_indices = index.find(terms)
                label_sums = np.bincount(
                    term_indices,
                    batch["label"][row_slice].to_numpy()[text_indices],
                    len(terms),
                ).astype(np.float64)
                doc_freqs = np.bincount(term_indices, minlength=len(terms))
                yield pa.record_batch(
                    {
                        "term": terms.cast(pa.string()),
                        "marked": label_sums,
                        "texts": doc_freqs,
                    }
                )

    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    counts = examples.select("text", "label").mapInArrow(
        count_terms, "term string, marked double, texts long"
    )
    label_sum = F.sum("marked")
    doc_freq = F.sum("texts")
    margin = z * F.sqrt(label_sum * (doc_freq - label_sum) / doc_freq + z**2 / 4)
    lower_bounds = counts.groupBy("term").agg(
        F.round((label_sum + z**2 / 2 - margin) / (doc_freq + z**2), 9).alias(
            "precision"
        )
    )
    qualifying_terms = lower_bounds.filter(
        F.col("precision") >= max(min_precision, (1 + base_rate) / 2)
    )
    return [
        row.term
        for row in qualifying_terms.orderBy(F.desc("precision"), "term")
        .limit(max_terms)
        .collect()
    ]
