"""Simple-8b encoding of 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many equal-width ids its other 60 bits hold. An outlier would increase the bit
width of the whole word, so it is *escaped*: replaced by a marker and stored in a separate list. Words never cross
block boundaries, and each block's word and escape offsets are stored, so blocks can be decoded independently.
"""

from dataclasses import dataclass

import numpy as np

from reckonry.llm.arrays import TOKEN_ID, lengths_to_offsets

BLOCK_IDS = 1024

# Ids per word and bits per id for each of the 16 selectors. The first two encode runs of zeros.
_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_WIDTHS = 60 // _COUNTS
# An escape costs four bytes, so the marker is chosen to escape at most this fraction of the ids.
_ESCAPED_SHARE = 1 / 20


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids. ``block_offsets`` has one ``(word offset, escape offset)`` row per block, plus the end offsets."""

    marker: int
    block_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _choose_escape_marker(ids: np.ndarray) -> int:
    """Return the maximum value of the smallest bit width that escapes at most ``_ESCAPED_SHARE`` of the ids."""
    markers = (2**width - 1 for width in _WIDTHS[2:-1].tolist())
    return next(
        (
            value
            for value in markers
            if np.count_nonzero(ids >= value) <= _ESCAPED_SHARE * len(ids)
        ),
        2**32 - 1,
    )


def _densest_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids from each position without crossing a block boundary."""
    sentinel_width = 64
    bit_widths = np.full(
        -(-len(ids) // BLOCK_IDS) * BLOCK_IDS, sentinel_width, np.uint8
    )
    bit_widths[: len(ids)] = np.frexp(ids)[1]
    bit_widths = np.pad(
        bit_widths.reshape(-1, BLOCK_IDS),
        ((0, 0), (0, _COUNTS[0])),
        constant_values=sentinel_width,
    )
    max_widths = bit_widths[:, :BLOCK_IDS].copy()
    selectors = np.full(max_widths.shape, len(_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(_COUNTS) - 1)):
        for offset in range(_COUNTS[selector + 1], _COUNTS[selector]):
            np.maximum(
                max_widths, bit_widths[:, offset : offset + BLOCK_IDS], out=max_widths
            )
        fits = max_widths <= int(_WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, num_ids: int) -> np.ndarray:
    """Return each word's start position under greedy packing. Vectorized across blocks, one word per iteration."""
    is_start = np.zeros(num_ids, bool)
    cursors = np.arange(0, num_ids, BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + _COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS != 0) & (cursors < num_ids)]
    return np.flatnonzero(is_start)


def _slot_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bit offset of each id within a word, as column vectors."""
    slots = np.arange(_COUNTS[selector])[:, None]
    return slots, (slots * _WIDTHS[selector]).astype(np.uint64)


def pack(ids: np.ndarray) -> PackedIds:
    marker = _choose_escape_marker(ids)
    escape_idx = np.flatnonzero(ids >= marker)
    clipped_ids = np.minimum(ids, marker)
    selectors = _densest_selectors(clipped_ids)
    starts = _word_starts(selectors, len(ids))
    selectors = selectors[starts]
    words = selectors.astype("<u8") << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx, (slots, shifts) = np.flatnonzero(selectors == selector), _slot_layout(
            selector
        )
        words[word_idx] |= np.bitwise_or.reduce(
            clipped_ids[starts[word_idx] + slots] << shifts
        )
    boundaries = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    block_offsets = np.column_stack(
        (np.searchsorted(starts, boundaries), np.searchsorted(escape_idx, boundaries))
    )
    return PackedIds(
        marker, block_offsets.astype("<u4"), words, ids[escape_idx].astype(TOKEN_ID)
    )


def unpack(packed: PackedIds, first_block: int = 0, end_block: int = -1) -> np.ndarray:
    """Decode the ids in blocks ``[first_block, end_block)``. Defaults to all blocks."""
    (first_word, first_escape), (end_word, end_escape) = packed.block_offsets[
        [first_block, end_block]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(_COUNTS[selectors])
    ids = np.empty(starts[-1], TOKEN_ID)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx, (slots, shifts) = np.flatnonzero(selectors == selector), _slot_layout(
            selector
        )
        ids[starts[word_idx] + slots] = (words[word_idx] >> shifts) & (
            2 ** int(_WIDTHS[selector]) - 1
        )
    ids[ids == packed.marker] = packed.escapes[first_escape:end_escape]
    return ids
