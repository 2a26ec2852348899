"""Simple-8b (Anh and Moffat, "Index compression using 64-bit words", 2010), extended with escapes.

The top four bits of a word select how the other 60 are divided into slots, with the first id in the lowest bits.
An all-ones slot is an *escape*: its id is the next entry in a separate list. This prevents one rare token from
forcing wide slots on its neighbours. Words never span blocks of ``IDS_PER_BLOCK`` ids, so decoding can
start at any block.
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.batches import lengths_to_offsets

IDS_PER_BLOCK = 1024

# Slot count and bits per slot for each selector. The first two selectors encode runs of zeros.
_SLOTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


@dataclass(frozen=True)
class PackedBlocks:
    """Consecutive encoded blocks. ``sizes`` has one (word count, escape count) row per block."""

    words: np.ndarray
    escapes: np.ndarray
    sizes: np.ndarray


def pack_blocks(ids: np.ndarray, escape_dtype: np.dtype) -> PackedBlocks:
    """Encode ``ids``, which must all fit in ``escape_dtype`` (16 or 32 bits). The last block is zero-padded."""
    ids = np.pad(ids, (0, -len(ids) % IDS_PER_BLOCK))
    best_selectors = _choose_selectors(
        ids.reshape(-1, IDS_PER_BLOCK), escape_dtype.itemsize
    ).ravel()
    starts = _find_word_starts(np.array(_SLOTS, np.uint8)[best_selectors])
    selectors = best_selectors[starts]
    words = selectors.astype("<u8") << 60
    is_escaped = np.zeros(len(ids), bool)
    for word_idx, positions, shifts, mask in _slots_by_selector(selectors, starts):
        slots = np.minimum(ids[positions], mask)
        is_escaped[positions] = slots == mask
        words[word_idx] |= np.bitwise_or.reduce(slots << shifts)
    sizes = np.column_stack(
        [
            np.bincount(starts // IDS_PER_BLOCK),
            is_escaped.reshape(-1, IDS_PER_BLOCK).sum(axis=1),
        ]
    )
    return PackedBlocks(words, ids[is_escaped].astype(escape_dtype), sizes)


def unpack_blocks(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ``words`` and ``escapes`` of complete blocks into ids."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(np.array(_SLOTS)[selectors])
    ids = np.zeros(offsets[-1], "<u4")
    is_escaped = np.zeros(offsets[-1], bool)
    for word_idx, positions, shifts, mask in _slots_by_selector(
        selectors, offsets[:-1]
    ):
        slots = (words[word_idx] >> shifts) & mask
        ids[positions], is_escaped[positions] = slots, slots == mask
    ids[is_escaped] = escapes
    return ids


def _slots_by_selector(selectors: np.ndarray, starts: np.ndarray):
    """Yield (word indices, id positions per slot, bit shifts, slot mask) for each selector in use, except zero runs."""
    for selector in np.flatnonzero(np.bincount(selectors)):
        if bits := _BITS[selector]:
            word_idx = np.flatnonzero(selectors == selector)
            slot_idx = np.arange(_SLOTS[selector])[:, None]
            yield word_idx, starts[word_idx] + slot_idx, (slot_idx * bits).astype(
                np.uint64
            ), np.uint64((1 << bits) - 1)


def _choose_selectors(blocks: np.ndarray, escape_bytes: int) -> np.ndarray:
    """Choose the selector with the fewest bits per id, including escapes, for a word starting at each position.

    A selector is evaluated only for blocks where a quarter of the ids fit its slots. The last selector fits any id.
    """
    best_costs = np.full(blocks.shape, 0xFFFF, np.uint16)
    lower_quartiles = np.partition(blocks, IDS_PER_BLOCK // 4, axis=1)[
        :, IDS_PER_BLOCK // 4
    ]
    for selector, (n_slots, bits) in enumerate(zip(_SLOTS, _BITS)):
        escape_threshold = max((1 << bits) - 1, 1)
        block_idx = np.flatnonzero(lower_quartiles < escape_threshold)
        escape_counts = _window_sums(
            (blocks[block_idx] >= escape_threshold).view(np.uint8), n_slots
        ).astype(np.uint16)
        # Pack the cost into the high bits and the selector into the low four, so one minimum finds both.
        costs = (escape_counts + 8 // escape_bytes) * (840 // n_slots * 16) + selector
        if not bits:
            costs[escape_counts > 0] = 0xFFFF
        best_costs[block_idx, : costs.shape[1]] = np.minimum(
            best_costs[block_idx, : costs.shape[1]], costs
        )
    return (best_costs & 15).astype(np.uint8)


def _window_sums(rows: np.ndarray, width: int) -> np.ndarray:
    """Compute sliding-window sums of size ``width`` along each row by recursive doubling."""
    if width == 1:
        return rows
    half_sums = _window_sums(rows, width // 2)
    sums = half_sums[:, : -(width // 2)] + half_sums[:, width // 2 :]
    return sums[:, :-1] + rows[:, width - 1 :] if width % 2 else sums


def _find_word_starts(strides: np.ndarray) -> np.ndarray:
    """Return the start position of each word by following ``strides``, vectorized across blocks."""
    is_start = np.zeros(len(strides), bool)
    positions = np.arange(0, len(strides), IDS_PER_BLOCK)
    while len(positions):
        is_start[positions] = True
        positions = positions + strides[positions]
        positions = positions[positions % IDS_PER_BLOCK > 0]
    return np.flatnonzero(is_start)
