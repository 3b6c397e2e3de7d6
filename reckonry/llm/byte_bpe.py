"""Byte-level BPE encoding and decoding using a SentencePiece model built directly from a rank file.

SentencePiece merges the adjacent pair whose merged piece scores highest, leftmost first. Storing each token as a
piece, with one character per byte and its negated rank as the score, reproduces the byte-level BPE merge order without
training. A rank file has one line per token: its base64-encoded bytes and its rank, which is also its id.
"""

import base64
import struct
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from reckonry.llm.arrays import TOKEN_ID, RaggedArray
from reckonry.llm.tasks import Columns, select_documents, map_batches
from reckonry.llm.tokenizing import ChunkEncoder, broadcast_vocabulary

# The pre-tokenization pattern that common byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b. These code points are all letters, which have no special meaning in SentencePiece.
_BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}

# Field numbers and enum values of the public schema sentencepiece_model.proto.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def _token_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def parse_ranks(rank_file: str) -> list[bytes]:
    """Parse the contents of a rank file and return its tokens in rank order."""
    lines = filter(None, map(str.split, rank_file.splitlines()))
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
    tokens = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must count from 0 without gaps")
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return tokens


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialize a SentencePiece BPE model with identity normalization, where piece ``i`` is ``tokens[i]``.

    The required ``<unk>`` piece comes last. It and any empty token use placeholders that no input text can match.
    """
    pieces = [
        _encode_proto_field(
            _PIECE_TEXT, (_token_to_unicode(token) or f"<empty {rank}>").encode()
        )
        + _encode_proto_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_proto_field(_PIECE_TEXT, b"<unk>")
        + _encode_proto_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_options = (
        _encode_proto_field(option, 0)
        for option in (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
    )
    return (
        b"".join(_encode_proto_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_proto_field(
            _MODEL_TRAINER, _encode_proto_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        )
        + _encode_proto_field(
            _MODEL_NORMALIZER,
            _encode_proto_field(_NORMALIZER_NAME, b"identity")
            + b"".join(disabled_options),
        )
    )


class _Codec(ChunkEncoder):
    def __init__(self, rank_file: str, pattern: str):
        super().__init__(self._tokenize, cuts=pattern == SPLIT_PATTERN)
        self._pattern = regex.compile(pattern)
        self._model = SentencePieceProcessor(
            model_proto=serialise_model(parse_ranks(rank_file))
        )
        pieces = self._model.id_to_piece(list(range(self._model.unk_id())))
        char_to_byte = {
            chr(code_point): byte for byte, code_point in _BYTE_TO_UNICODE.items()
        }
        token_bytes = [
            bytes(char_to_byte[char] for char in piece if char in char_to_byte)
            for piece in pieces
        ]
        self._token_bytes = pa.array(token_bytes, pa.large_binary())
        # A pre-token in the vocabulary encodes as a single token, even if no sequence of merges produces it.
        piece_encodings = zip(
            pieces, self._model.encode(pieces, num_threads=1), strict=True
        )
        self._unreachable = {
            piece: [rank]
            for rank, (piece, ids) in enumerate(piece_encodings)
            if ids != [rank]
        }

    def _tokenize(self, chunks: list[str]) -> list[list[int]]:
        split_chunks = [
            [
                _token_to_unicode(match[0].encode())
                for match in self._pattern.finditer(chunk)
            ]
            for chunk in chunks
        ]
        pre_tokens = list(chain.from_iterable(split_chunks))
        ids = map(
            self._unreachable.get,
            pre_tokens,
            self._model.encode(pre_tokens, num_threads=1),
        )
        return [
            list(chain.from_iterable(islice(ids, len(chunk_pre_tokens))))
            for chunk_pre_tokens in split_chunks
        ]

    def decode(self, ids: RaggedArray) -> pa.Array:
        if len(ids.values) and ids.values.max() >= len(self._token_bytes):
            raise ValueError(f"id {ids.values.max()} is not in the vocabulary")
        decoded = RaggedArray.from_arrow(self._token_bytes.take(ids.values), np.uint8)
        return RaggedArray(decoded.values, decoded.offsets[ids.offsets]).to_arrow()


@lru_cache(maxsize=1)
def _get_codec(rank_file: str, pattern: str) -> _Codec:
    return _Codec(rank_file, pattern)


def encode(
    docs: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    *,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each document without special tokens, returning ``doc_id``, ``n_tokens`` and ``ids``.

    ``rank_file`` is the contents of a rank file. Each match of ``pattern`` is encoded independently. ``ids`` is binary:
    little-endian unsigned 32-bit integers. With ``decode_again``, the same task adds a ``decoded`` column for
    round-trip validation of a vocabulary against a corpus.

    Rows are processed independently, with no shuffle. Null or empty text yields no tokens, long texts are not
    truncated, null and duplicate document ids pass through, other columns are ignored, and empty input produces
    empty output.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, rank_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        codec = _get_codec(vocabulary.value, pattern)
        ids = codec.encode(batch["text"])
        return [
            batch["doc_id"],
            ids.lengths,
            ids.to_arrow(),
            *([codec.decode(ids)] if decode_again else []),
        ]

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if decode_again else ""
    )
    return map_batches(select_documents(docs), encode_batch, schema)


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's ``ids`` to bytes, returning ``doc_id`` and ``decoded``. The bytes may not be valid UTF-8.

    Null ``ids`` are treated as empty, and an out-of-vocabulary id raises an error.
    """
    vocabulary = broadcast_vocabulary(encoded_df.sparkSession, rank_file)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = RaggedArray.from_arrow(batch["ids"], TOKEN_ID)
        return batch["doc_id"], _get_codec(vocabulary.value, SPLIT_PATTERN).decode(ids)

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(ids_df, decode_batch, "doc_id long, decoded binary")
