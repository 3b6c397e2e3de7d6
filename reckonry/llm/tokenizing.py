"""Batch tokenization of full texts with a pretrained vocabulary.

The byte-level BPE split regex has no lookbehind, and certain positions always start a new pre-token. Splitting a text
at those positions yields *chunks* whose concatenated token ids equal those of the full text. Most chunks are words that
the worker has already cached, so only a few percent have to go through the tokenizer.
"""

import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reckonry.llm.arrays import TOKEN_ID, RaggedArray, lengths_to_offsets
from reckonry.llm.words import hash_strings
from reckonry.runtime import files

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 32
# Reset the cache after this many misses, so that a full cache can adapt when the language of the corpus changes.
_MISSES_PER_CACHE_RESET = 10 * _MAX_CACHED_CHUNKS
_CHUNKS_PER_CALL = 4096
_MAX_VOCABULARY_BYTES = 64 << 20

# Lookup table of bytes that can never start a whitespace character. The four excluded values are the UTF-8 lead
# bytes of non-ASCII whitespace.
_IS_NON_SPACE_LEAD_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    if "/" not in path:
        path = f"{os.environ.get('TOKENIZER_DIR', '.')}/{path}"
    if os.path.exists(path):
        path = f"file://{os.path.abspath(path)}"
    if files.size(spark, path) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(files.read_text(spark, path))


def _chunk_start_mask(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions guaranteed to start a pre-token, regardless of the wider context."""
    is_letter = (utf8 | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(utf8) + 1, bool)
    # A non-letter ASCII character ends a run of letters.
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (utf8[1:] < 0x80)
    # A space attaches to the following non-whitespace character.
    spaces = np.flatnonzero(utf8[:-1] == ord(" "))
    is_boundary[spaces] |= _IS_NON_SPACE_LEAD_BYTE[utf8[spaces + 1]]
    # A newline between non-whitespace characters is its own pre-token.
    newlines = np.flatnonzero(utf8[1:-1] == ord("\n")) + 1
    is_boundary[newlines + 1] |= (
        (utf8[newlines - 1] > 0x20)
        & (utf8[newlines - 1] < 0x80)
        & _IS_NON_SPACE_LEAD_BYTE[utf8[newlines + 1]]
    )
    return is_boundary


class _ChunkCache:
    """Cache of token ids by chunk, stored in flat arrays that use a fraction of the memory of a dict.

    The hash only locates a candidate entry. A hit requires the stored chunk to match, so collisions are safe.
    """

    def __init__(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def recall(self, chunks: pa.Array) -> pa.Array:
        """Return the cached token ids of each chunk, or null on a cache miss."""
        if not len(self._chunks):
            return pa.nulls(len(chunks), self._ids.type)
        indices = self._places.take(
            np.searchsorted(self._hashes, hash_strings(chunks)), mode="clip"
        )
        is_miss = pc.not_equal(self._chunks.take(indices), chunks).to_numpy(
            zero_copy_only=False
        )
        return self._ids.take(pa.array(indices, mask=is_miss))

    def learn(self, chunks: pa.Array, ids: pa.Array) -> None:
        """Cache chunks within the length limit, up to capacity. ``chunks`` must be distinct and not yet cached."""
        is_short = pc.utf8_length(chunks).to_numpy() <= _MAX_CACHED_CHUNK_BYTES
        if not len(
            to_cache := np.flatnonzero(is_short)[
                : _MAX_CACHED_CHUNKS - len(self._chunks)
            ]
        ):
            return
        order = np.argsort(hashes := hash_strings(chunks.take(to_cache)))
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._places = np.insert(
            self._places, insert_positions, len(self._chunks) + order
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks.take(to_cache)])
        self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])


class ChunkEncoder:
    """Encoder with a bounded chunk cache. Splits texts into chunks if ``cuts`` is set, otherwise encodes them whole."""

    def __init__(
        self, encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]], cuts: bool
    ):
        self._encode_chunks = encode_chunks
        self._cuts = cuts
        self._known = _ChunkCache()
        self._misses = 0

    def _encoded(self, chunks: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            yield from (array("I", ids).tobytes() for ids in self._encode_chunks(batch))

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._misses > _MISSES_PER_CACHE_RESET:
            self._known, self._misses = _ChunkCache(), 0
        cached_ids = self._known.recall(chunks)
        if not cached_ids.null_count:
            return cached_ids
        uncached_chunks = chunks.filter(cached_ids.is_null())
        self._misses += len(uncached_chunks)
        ids = pa.array(self._encoded(uncached_chunks), cached_ids.type)
        self._known.learn(uncached_chunks, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        utf8 = RaggedArray.from_arrow(texts)
        is_boundary = (
            _chunk_start_mask(utf8.values)
            if self._cuts
            else np.zeros(len(utf8.values) + 1, bool)
        )
        is_boundary[utf8.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = (
            RaggedArray(utf8.values, boundaries)
            .to_arrow(pa.large_string())
            .dictionary_encode()
        )
        ids = RaggedArray.from_arrow(
            self._ids_of(chunks.dictionary).take(chunks.indices), TOKEN_ID
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, utf8.offsets)]
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in definition["added_tokens"])
    )


class TextEncoder(ChunkEncoder):
    """Encoder for a ``tokenizers`` JSON definition. Adds no special tokens and treats their strings as plain text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(self._tokenize, _is_plain_byte_level(json.loads(definition)))

    def _tokenize(self, chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each token as code point offsets into the concatenated texts.

        A token that covers part of a multi-byte character spans the whole character.
        """
        utf8 = RaggedArray.from_arrow(texts)
        char_offsets = lengths_to_offsets((utf8.values & 0xC0) != 0x80)
        if self._cuts:
            byte_offsets = lengths_to_offsets(
                self._token_bytes[self.encode(texts).values]
            )
            return (
                char_offsets[byte_offsets[:-1] + 1] - 1,
                char_offsets[byte_offsets[1:]],
            )
        encodings = self._tokenizer.encode_batch(
            texts.to_pylist(), add_special_tokens=False
        )
        spans = [
            np.array(encoding.offsets, np.int64).reshape(-1, 2) + text_start
            for encoding, text_start in zip(
                encodings, char_offsets[utf8.offsets[:-1]], strict=True
            )
        ]
        return tuple(np.concatenate(spans).T)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the worker's encoder, reusing its cache across tasks. Defaults to one thread, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
