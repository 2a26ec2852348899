"""Array helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``lengths`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of ``values``, split at the given element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about 2 MB of ``texts`` to bound memory use. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.flatnonzero(np.diff(byte_offsets // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about 2 MB of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Yield batches of complete groups, with a slice for each group. Input must be sorted by an integer ``key``."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = rows[key].to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        if starts[-1]:
            yield rows[: starts[-1]], [
                slice(start, stop) for start, stop in pairwise(starts)
            ]
        pending = [rows[starts[-1] :]] if len(rows) else []
    for rows in pending:
        yield rows, [slice(0, len(rows))]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of the ``width`` values starting at each position, zero-padding at the end."""
    hashes = values.copy()
    for step in range(1, width):
        hashes *= _HASH_BASE
        hashes[:-step] += values[step:]
    return hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize ``texts`` on ASCII whitespace (space, and tab through carriage return)."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]
