"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, 2010), with escape values and block offsets.

The top 4 bits of each 64-bit word are a selector giving the count and bit width of the ids in the 60-bit payload.
The maximum 15-bit value is an escape marker: the actual id is the next entry in a separate array. A rare large id
therefore costs four extra bytes instead of widening its neighbours. Words never cross block boundaries, and each
block's word and escape offsets are stored, so any range of blocks can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

from clubledger.llm.arrays import sizes_to_offsets

IDS_PER_BLOCK = 480
ESCAPE = (1 << 15) - 1

# Ids per word and bits per id, for selectors 0 to 15.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = np.uint64(60)


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. ``offsets`` has one (word offset, escape offset) row per block, plus a final row of totals."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids greedily, packing as many consecutive ids into each word as any selector allows."""
    values = np.minimum(ids, ESCAPE).astype(np.uint16)
    selectors = _find_densest_selectors(values)
    block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))

    # Vectorised across blocks: each iteration advances every unfinished block by one word.
    is_word_start = np.zeros(len(ids), bool)
    positions = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]

    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        indices = np.flatnonzero(word_selectors == selector)
        slots, shifts = _get_slot_layout(selector)
        words[indices] |= np.bitwise_or.reduce(
            values[word_starts[indices] + slots].astype(np.uint64) << shifts
        )

    escape_indices = np.flatnonzero(values == ESCAPE)
    offsets = np.column_stack(
        [
            word_starts.searchsorted(block_offsets),
            escape_indices.searchsorted(block_offsets),
        ]
    )
    return PackedIds(
        words, ids[escape_indices].astype(np.uint32), offsets.astype(np.uint32)
    )


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions ``[start, stop)``, decoding only the blocks that contain them."""
    first_block = start // IDS_PER_BLOCK
    end_block = -(-stop // IDS_PER_BLOCK)
    (first_word, first_escape), (end_word, end_escape) = packed.offsets[
        [first_block, end_block]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = sizes_to_offsets(COUNTS[selectors])
    ids = np.empty(word_starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        slots, shifts = _get_slot_layout(selector)
        ids[word_starts[indices] + slots] = (words[indices] >> shifts) & np.uint64(
            (1 << WIDTHS[selector]) - 1
        )
    ids[ids == ESCAPE] = packed.escapes[first_escape:end_escape]
    return ids[start - first_block * IDS_PER_BLOCK : stop - first_block * IDS_PER_BLOCK]


def _get_slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and bit offset of each slot in a word, as column vectors."""
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * WIDTHS[selector]).astype(np.uint64)


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids without crossing a block boundary."""
    remaining = np.resize(np.arange(IDS_PER_BLOCK, 0, -1, dtype=np.int16), len(values))
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    window_max, window_size = values, 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        # Each count is at most twice the previous one, so two overlapping windows give the next window's maximum.
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = (window_max <= min((1 << width) - 1, ESCAPE)) & (
            remaining[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
