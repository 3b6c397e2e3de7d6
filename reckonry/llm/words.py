"""64-bit hashing of words and word shingles. Text is split on ASCII whitespace, and only A-Z are lowercased."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reckonry.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    mix64,
)

# Any odd multiplier works; this is 2^64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the batch's vocabulary of distinct words, and each text as indices into that vocabulary."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(parts.values, "")
    words = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        parts.offsets.to_numpy()
    ]
    return words.dictionary, RaggedArray(words.indices.to_numpy(), offsets)


def word_spans(text: str) -> np.ndarray:
    """Return one ``(start, end)`` row per word, as code point offsets."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash for each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= _MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def text_shingles(text: str, width: int) -> np.ndarray:
    """Hash the full-width shingles of a single text, in order."""
    return rolling_hashes(
        np.fromiter(map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64),
        width,
    )


def shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles, in order. A shorter text yields one shingle, or none if it has no words."""
    vocabulary, words = split_words(texts)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * len(words), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = hash_strings(vocabulary)[
        words.values
    ]
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    return RaggedArray(
        rolling_hashes(padded, width)[concat_ranges(starts, counts)],
        lengths_to_offsets(counts),
    )
