"""Byte-level BPE tokenization using a SentencePiece model built from a rank file.

SentencePiece's BPE merges the adjacent pair that forms the highest-scoring piece, leftmost first.
Mapping each byte to one character and scoring each token by its negative rank makes this equivalent
to byte-level BPE. No training is needed: the model is written directly in its serialised form.
"""

import base64
import struct
import sys
from array import array
from collections.abc import Mapping
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, normalizers

from shopweave.llm.arrays import to_code_points, to_list_array, lengths_to_offsets
from shopweave.llm.documents import sanitize_text, with_struct_fields
from shopweave.llm.memo import WordCache
from shopweave.llm.runtime import apply_model_udf

# Pre-tokenization pattern used to build the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b so that no piece contains a space or control character.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# A code point that no version of Unicode will assign.
_NONCHARACTER = 0xFFFF
_UNICODE_PLANE_SIZE = 1 << 16

# Enum values from the SentencePiece model format.
_NORMAL, _UNKNOWN, _UNUSED = 1, 2, 5
_BPE_MODEL_TYPE = 2


class ByteBpe:
    """Byte-level BPE tokenizer that uses ranks as token ids. All 256 single bytes must have a rank.

    The split pattern is applied using the Unicode version of the tokenizer libraries. ``regex`` may
    recognise newer letters and numbers, which would produce ids that differ from those a model was
    trained on.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte."
            )
        self.model_proto = build_sentencepiece_model(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        pre_tokens = self._pre_tokens(text)
        return np.frombuffer(
            b"".join(map(self._memo.__getitem__, pre_tokens)), np.int32
        )

    def encode_each(self, texts: pa.Array) -> pa.Array:
        return to_list_array(
            [self.encode(text) for text in texts.to_pylist()], np.int32
        )

    def decode_each(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(-1))
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def encode_and_decode_each(self, texts: pa.Array) -> pa.Array:
        ids = self.encode_each(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_each(ids)], ["ids", "decoded"]
        )

    def _pre_tokens(self, text: str) -> list[str]:
        code_points = to_code_points(text)
        is_assigned = _assigned_code_point_mask().take(code_points)
        if is_assigned.all():
            return self._pattern.findall(text)
        masked = (
            np.where(is_assigned, code_points, _NONCHARACTER)
            .tobytes()
            .decode("utf-32-le")
        )
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _encode_pre_token(self, pre_token: str) -> bytes:
        return array(
            "i", self._processor.encode(_token_to_piece(pre_token.encode()))
        ).tobytes()

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_pre_token)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_proto)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Lookup table from token id to bytes. The model's placeholder pieces map to null."""
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        tokens = [
            (
                None
                if piece.isascii()
                else piece.translate(_CHAR_TO_BYTE).encode("latin-1")
            )
            for piece in pieces
        ]
        return pa.array(tokens, pa.binary())

    def __getstate__(self) -> dict:
        return {"model_proto": self.model_proto, "_pattern": self._pattern}


def encode_documents(
    documents: DataFrame, bpe: ByteBpe, decode: bool = False
) -> DataFrame:
    """Tokenize the full text into ``ids``. If ``decode`` is set, also add the bytes as ``decoded``.

    There are no special tokens: text that looks like one is encoded as ordinary text. Null or empty
    text produces an empty list. Rows are encoded independently, without a shuffle.
    """
    spark = documents.sparkSession
    if not decode:
        ids = apply_model_udf(
            spark, bpe, ByteBpe.encode_each, "array<int>", sanitize_text()
        )
        return documents.withColumn("ids", ids)
    return_type = "struct<ids: array<int>, decoded: binary>"
    result = apply_model_udf(
        spark, bpe, ByteBpe.encode_and_decode_each, return_type, sanitize_text()
    )
    return with_struct_fields(documents, result, ["ids", "decoded"])


def decode_documents(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Truncated ids may produce invalid UTF-8.

    A null list decodes to empty bytes. A list with a null or out-of-vocabulary id decodes to null.
    """
    decoded = apply_model_udf(
        encoded.sparkSession, bpe, ByteBpe.decode_each, "binary", F.col("ids")
    )
    return encoded.withColumn("decoded", decoded)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised BPE model with identity normalisation, using ranks as piece ids."""
    tokens = {rank: token for token, rank in ranks.items() if token}
    pieces = [
        (
            (_token_to_piece(tokens[rank]), -rank, _NORMAL)
            if rank in tokens
            else (f"<{rank}>", 0, _UNUSED)
        )
        for rank in range(max(tokens) + 1)
    ]
    # The format requires an unknown piece. It is never emitted, since every byte is a piece.
    pieces.append(("<unk>", 0, _UNKNOWN))
    encoded_pieces = (
        _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, piece.encode())
            + _encode_protobuf_field(2, float(score))
            + _encode_protobuf_field(3, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    trainer_spec = _encode_protobuf_field(3, _BPE_MODEL_TYPE)
    # Disable add_dummy_prefix (3), remove_extra_whitespaces (4) and escape_whitespaces (5).
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return b"".join(
        [
            *encoded_pieces,
            _encode_protobuf_field(2, trainer_spec),
            _encode_protobuf_field(3, normalizer_spec),
        ]
    )


@cache
def _assigned_code_point_mask() -> np.ndarray:
    """Return a boolean mask of the code points assigned in the Unicode tables of ``tokenizers``."""
    drop_unassigned = normalizers.Replace(Regex(r"\p{Cn}+"), "").normalize_str
    is_assigned = np.zeros(sys.maxunicode + 1, bool)
    for plane in np.arange(len(is_assigned), dtype="<u4").reshape(
        -1, _UNICODE_PLANE_SIZE
    ):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        is_assigned[to_code_points(drop_unassigned(characters))] = True
    return is_assigned


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    if value < 0x80:
        return bytes([value])
    return bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
