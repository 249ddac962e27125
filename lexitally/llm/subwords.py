"""Feature hashing for the subword classifier: words, character n-grams and word context."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexitally.llm.arrays import (
    to_byte_buffer,
    mix_hash,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    find_runs,
    wrap_texts,
)

NGRAM_LENGTHS = (3, 4, 5)


class SubwordFeatures:
    """Hashed features for a batch of texts, as bucket indices in ``[0, buckets)``.

    Texts are split on ASCII whitespace and lowercased. An end-of-sequence token is appended, so every
    text has at least one token. Each token has four equally weighted feature groups: the word, the mean
    of its character n-grams, its bigram with the previous word, and whether the trigram ending at it
    occurred earlier in the text. A text is represented by the mean of its tokens. Character n-grams
    are hashed only once per distinct word.
    """

    def __init__(self, texts: pa.Array, buckets: int):
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(wrap_texts(texts.fill_null(""), "", " </s>"))
        )
        tokens = token_lists.flatten().dictionary_encode()
        self._words = tokens.indices.to_numpy()
        self._sizes = token_lists.value_lengths().to_numpy()
        word_hashes, ngram_hashes, self._ngram_counts = _hash_spellings(
            pc.utf8_lower(tokens.dictionary)
        )
        self._ngrams = (ngram_hashes % buckets).astype(np.int32)
        self._first_ngrams, self._first_tokens = sizes_to_offsets(
            self._ngram_counts
        ), sizes_to_offsets(self._sizes)

        unigrams = word_hashes[self._words]
        positions = local_indices(self._sizes)
        lag1, lag2 = (np.roll(unigrams, lag) * (positions >= lag) for lag in (1, 2))
        # Hash each bigram by the difference of its word hashes, so all immediate repeats share one bucket.
        bigrams = mix_hash(unigrams - lag1)
        trigrams = mix_hash(
            mix_hash(mix_hash(mix_hash(parent_indices(self._sizes)) + lag2) + lag1)
            + unigrams
        )
        self._of_token = (
            np.stack([unigrams, bigrams, mix_hash(1 + _is_duplicate(trigrams))])
            % buckets
        ).astype(np.int32)
        self._shares = len(self._of_token) + 1

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return each text's weighted mean of ``values``, which holds one value per bucket."""
        ngram_means = (
            np.add.reduceat(values[self._ngrams], self._first_ngrams[:-1])
            / self._ngram_counts
        )
        token_sums = values[self._of_token].sum(axis=0) + ngram_means[self._words]
        return np.add.reduceat(token_sums, self._first_tokens[:-1]) / (
            self._shares * self._sizes
        )

    def bag(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's distinct bucket indices and their weights, normalised to sum to 1."""
        token_slice = slice(
            self._first_tokens[text_index], self._first_tokens[text_index + 1]
        )
        word_ids, word_counts = np.unique(self._words[token_slice], return_counts=True)
        ngram_counts = self._ngram_counts[word_ids]
        token_buckets = self._of_token[:, token_slice].ravel()
        ngram_buckets = self._ngrams[
            np.repeat(self._first_ngrams[word_ids], ngram_counts)
            + local_indices(ngram_counts)
        ]
        buckets, inverse = np.unique(
            np.concatenate([token_buckets, ngram_buckets]), return_inverse=True
        )
        weights = np.bincount(
            inverse,
            np.concatenate(
                [
                    np.ones(len(token_buckets)),
                    np.repeat(word_counts / ngram_counts, ngram_counts),
                ]
            ),
        )
        return buckets, (weights / weights.sum()).astype(np.float32)


def _hash_spellings(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, the character n-gram hashes of each ``<word>`` in word order, and n-gram counts per word."""
    wrapped_words = wrap_texts(words, "<", ">")
    code_points = np.frombuffer(
        to_byte_buffer(wrapped_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(wrapped_words).to_numpy()
    remaining_chars = np.repeat(lengths, lengths) - local_indices(lengths)

    hashes = np.zeros(len(code_points), dtype=np.uint64)
    hashes_by_length = []
    for offset in range(max(NGRAM_LENGTHS)):
        hashes = mix_hash(hashes + np.roll(code_points, -offset))
        if offset + 1 in NGRAM_LENGTHS:
            hashes_by_length.append(hashes)
    ngrams = np.column_stack(hashes_by_length)[
        remaining_chars[:, None] >= NGRAM_LENGTHS
    ]
    ngram_counts = np.maximum(lengths[:, None] + 1 - NGRAM_LENGTHS, 0).sum(axis=1)
    return (
        np.add.reduceat(
            mix_hash(remaining_chars << 32 | code_points),
            sizes_to_offsets(lengths)[:-1],
        ),
        ngrams,
        ngram_counts,
    )


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_mask = np.ones(len(values), dtype=bool)
    duplicate_mask[np.minimum.reduceat(order, find_runs(values[order])[0])] = False
    return duplicate_mask
