"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018).

The possible segmentations of a text form a lattice. Forward filtering sums the weights of the paths
to each position, and backward sampling then draws one path in proportion to its weight. Randomness
comes from hashing the row's key and the position, so results are deterministic across tasks and retries.

The lattice is built over the raw bytes of the text. No normalisation is applied, and out-of-vocabulary
input falls back to byte pieces, so decoding is lossless.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_array,
    mix_hash,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    wrap_texts,
)
from lexitally.llm.frames import apply_model
from lexitally.sources import filesystem

# The character that represents a space in SentencePiece vocabularies.
_SPACE_MARK = "\u2581"
# Low enough that byte fallback is used only when there is no alternative.
_FALLBACK_LOG_WEIGHT = -1000.0
# A lattice needs on the order of 100 bytes per byte of text, so process texts in small slices.
_SLICE_BYTES = 2**20
_DECODE_ROWS = 512


@dataclass(frozen=True)
class PieceModel:
    """Bytes (empty for control pieces) and log probability per piece id, and the fallback piece id per byte."""

    pieces: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: list[int]


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a SentencePiece model with byte fallback from any path accessible to the Spark session.

    A unigram model's scores are log probabilities. A BPE model has only integer merge ranks,
    so its piece probabilities are derived from those ranks using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=filesystem.read_bytes(spark, path)
    )
    ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(processor.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")

    def piece_to_bytes(piece_id: int) -> bytes:
        if processor.is_byte(piece_id):
            return bytes([byte_ids.index(piece_id)])
        if (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            return b""
        return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()

    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return PieceModel([piece_to_bytes(piece_id) for piece_id in ids], scores, byte_ids)


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled with weight ``probability ** alpha``. No shuffle is needed.

    A higher ``alpha`` favours the most likely segmentation. Change ``seed`` for each epoch.
    As in SentencePiece, a space is prepended to the text. Null text gives null and empty text an empty
    array. Null keys are treated like any other, and duplicate rows get identical pieces. Long texts are
    not truncated. Other columns pass through; an existing ``piece_ids`` column is overwritten.
    """
    sampler = _Sampler(model, alpha)
    row_seed = F.xxhash64(F.lit(seed), key_col)
    piece_ids = apply_model(
        sampler,
        _Sampler.sample,
        "array<int>",
        text_col,
        row_seed,
        slice_bytes=_SLICE_BYTES,
    )
    return docs.withColumn("piece_ids", piece_ids)


def decode_pieces(
    df: DataFrame, model: PieceModel, *, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column. A null array decodes to null.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocab = pa.array([*model.pieces, b""], pa.binary())

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_ROWS):
                yield _decode(batch[start : start + _DECODE_ROWS], vocab)

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))


def _decode(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    empty_id = len(vocab) - 1
    data, piece_offsets = to_byte_buffer(
        vocab.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
    )
    row_offsets = piece_offsets[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = [
        text.removeprefix(b" ").decode(errors="replace")
        for text in binary_array(data, row_offsets).to_pylist()
    ]
    return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)


class _PieceTrie:
    """Reverse trie for finding all pieces that end at a position. State 0 is the dead state and 1 is the root."""

    def __init__(self, model: PieceModel):
        fallback_ids = set(model.byte_ids)
        regular_pieces = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece and piece_id not in fallback_ids
        }
        piece_to_id = {
            bytes([byte]): piece_id for byte, piece_id in enumerate(model.byte_ids)
        } | regular_pieces
        suffixes = sorted(
            {piece[start:] for piece in piece_to_id for start in range(len(piece) + 1)},
            key=len,
        )
        suffix_to_state = {
            suffix: state for state, suffix in enumerate(suffixes, start=1)
        }

        self.lengths = np.array([len(piece) for piece in model.pieces], dtype=np.int32)
        self.piece_at = np.array(
            [-1, *(piece_to_id.get(suffix, -1) for suffix in suffixes)], dtype=np.int32
        )
        self.steps = np.zeros(
            256 * len(self.piece_at), dtype=np.min_scalar_type(len(self.piece_at))
        )
        self.steps[
            [256 * suffix_to_state[suffix[1:]] + suffix[0] for suffix in suffixes[1:]]
        ] = range(2, len(self.piece_at))
        self.joins = np.zeros(256 * 256, dtype=bool)
        self.joins[
            [256 * suffix[0] + suffix[1] for suffix in suffixes if len(suffix) > 1]
        ] = True

    def cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets that no piece can span. Segments between them, mostly words, are sampled independently."""
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching indices into ``ends`` and their piece ids for length 1, 2, ..., up to ``max_lengths``."""
        active = np.arange(len(ends))
        states = np.ones(len(ends), dtype=np.int64)
        length = 0
        while len(active):
            length += 1
            states = self.steps[256 * states + data[ends[active] - length]].astype(
                np.int64
            )
            piece_ids = self.piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            yield active[matched], piece_ids[matched]
            extendable = np.flatnonzero((states > 0) & (max_lengths[active] > length))
            active = active[extendable]
            states = states[extendable]


class _Lattice:
    """Forward-filtered segmentation lattices for a batch of words.

    A node is a word prefix, and its depth is its length in bytes. Nodes are numbered by depth and then by
    word, longest word first, so that each depth is one vectorised step. Edges are sorted by their end node.
    """

    def __init__(self, words: pa.Array, trie: _PieceTrie, log_weights: np.ndarray):
        data, offsets = to_byte_buffer(words)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        node_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        node_offsets = sizes_to_offsets(node_counts)
        depths = parent_indices(node_counts)
        word_ranks = local_indices(node_counts)
        self.word_count = len(lengths)
        self.last_nodes = node_offsets[lengths] + np.argsort(longest_first)

        non_root = slice(self.word_count, None)
        matches = list(
            trie.matches(
                data,
                (offsets[longest_first][word_ranks] + depths)[non_root],
                depths[non_root],
            )
        )
        in_degrees = np.zeros(len(depths), dtype=np.int64)
        for nodes, _ in matches:
            nodes += self.word_count
            in_degrees[nodes] += 1
        self.first_edges = sizes_to_offsets(in_degrees)
        self.pieces = np.empty(self.first_edges[-1], dtype=np.int32)
        self.sources = np.empty(self.first_edges[-1], dtype=np.int64)
        for length, (nodes, piece_ids) in enumerate(matches, start=1):
            in_degrees[nodes] -= 1
            edges = self.first_edges[nodes] + in_degrees[nodes]
            self.pieces[edges], self.sources[edges] = (
                piece_ids,
                node_offsets[depths[nodes] - length] + word_ranks[nodes],
            )

        log_sums = np.zeros(len(depths))
        log_paths = log_weights[self.pieces]
        for start, end in zip(node_offsets[1:-1].tolist(), node_offsets[2:].tolist()):
            edges = slice(self.first_edges[start], self.first_edges[end])
            log_paths[edges] += log_sums[self.sources[edges]]
            log_sums[start:end] = np.logaddexp.reduceat(
                log_paths[edges], self.first_edges[start:end] - edges.start
            )
        # Accumulate probabilities in fixed point so that rounding never depends on other words in the batch.
        edge_probs = np.exp(log_paths - np.repeat(log_sums, np.diff(self.first_edges)))
        self.share_sums = sizes_to_offsets((edge_probs * 2**30).astype(np.int64))

    def draw(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample one incoming edge per node, in proportion to the weight of the paths through it."""
        edges = self.first_edges[nodes]
        low = self.share_sums[edges]
        high = self.share_sums[self.first_edges[nodes + 1]]
        targets = low + ((random_bits >> 32).view(np.int64) * (high - low) >> 32)
        active = np.flatnonzero(self.share_sums[edges + 1] <= targets)
        while len(active):
            edges[active] += 1
            active = active[self.share_sums[edges[active] + 1] <= targets[active]]
        return edges


class _Sampler:
    """Samples segmentations for batches of texts. Each worker builds the trie lazily."""

    def __init__(self, model: PieceModel, alpha: float):
        self.model = model
        self.log_weights = alpha * model.log_probabilities
        self.log_weights[model.byte_ids] = _FALLBACK_LOG_WEIGHT * max(1.0, alpha)

    @cached_property
    def trie(self) -> _PieceTrie:
        return _PieceTrie(self.model)

    def sample(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(
            pc.if_else(pc.equal(texts, ""), None, wrap_texts(texts, " ", ""))
        )
        piece_id_by_end = np.full(len(data) + 1, -1, dtype=np.int32)
        if len(data):
            boundaries = self.trie.cut(data, offsets)
            words = binary_array(data, boundaries).dictionary_encode()
            lattice = _Lattice(words.dictionary, self.trie, self.log_weights)
            nodes = lattice.last_nodes[words.indices.to_numpy()]
            ends = boundaries[1:]
            base_seeds = np.repeat(
                seeds.to_numpy() - offsets[:-1],
                np.diff(np.searchsorted(boundaries, offsets)),
            )
            while len(nodes):
                edges = lattice.draw(nodes, mix_hash(base_seeds + ends))
                piece_ids = lattice.pieces[edges]
                nodes = lattice.sources[edges]
                piece_id_by_end[ends] = piece_ids
                ends = ends - self.trie.lengths[piece_ids]
                active = np.flatnonzero(nodes >= lattice.word_count)
                nodes = nodes[active]
                ends = ends[active]
                base_seeds = base_seeds[active]
        piece_ends = np.flatnonzero(piece_id_by_end >= 0)
        sizes = np.diff(np.searchsorted(piece_ends, offsets, side="right"))
        return list_array(piece_id_by_end[piece_ends], sizes, texts.is_null())
