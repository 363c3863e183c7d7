"""Byte-level BPE using a sentencepiece model built directly from a rank file.

Each byte maps to one character, and each token to a piece whose score is its negative rank. Since
sentencepiece merges the highest-scoring pair first, merges follow rank order exactly.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from chicane.llm.batches import (
    flatten_lists,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from chicane.llm.corpus import whole_text

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# U+0100 to U+01FF are all letters, so sentencepiece treats none of them as special.
BYTE_TO_UNICODE = {byte: 0x100 + byte for byte in range(256)}
UNICODE_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_UNICODE.items()}

PRE_TOKEN_CACHE_SIZE = 300_000
MAX_CACHED_PRE_TOKEN_LENGTH = 32


@dataclass(frozen=True)
class ByteBpe:
    """A serialized sentencepiece model with ranks as token ids, plus a pre-tokenization regex."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(
        cls, path: Path | str, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load ``<base64 token> <rank>`` lines. Ranks must run from 0 and cover all 256 bytes."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        n_byte_tokens = sum(len(token) == 1 for token in tokens.values())
        if sorted(tokens) != list(range(len(tokens))) or n_byte_tokens != 256:
            raise ValueError(
                f"{path} must number its tokens from 0 and hold all 256 bytes"
            )

        model = sentencepiece_model_pb2.ModelProto()
        model.trainer_spec.model_type = model.trainer_spec.BPE
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        model.normalizer_spec.escape_whitespaces = False
        for rank in range(len(tokens)):
            model.pieces.add(piece=_bytes_to_unicode(tokens[rank]), score=-rank)
        model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
        return cls(model.SerializeToString(), pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into a ``token_ids`` column. Null or empty text yields an empty array.

        Special tokens are not recognized and are encoded as ordinary text.
        """

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.encoder(), batches)

        return limit_arrow_batch_size(docs).withColumn(
            "token_ids", encode_udf(whole_text())
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column.

        The output is binary because a token sequence may end mid-character. A null list yields
        empty bytes, a list containing a null id yields null, and an out-of-vocabulary id raises.
        """

        @F.arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self.decoder(), batches)

        return limit_arrow_batch_size(df).withColumn("decoded", decode_udf("token_ids"))

    def encoder(self) -> Callable[[pa.StringArray], pa.ListArray]:
        """Create a function that encodes Arrow batches within a single task."""
        split = regex.compile(self.pattern).findall
        get_ids = _PreTokenCache(self.model).__getitem__

        def encode_batch(texts: pa.StringArray) -> pa.ListArray:
            packed = [b"".join(map(get_ids, split(text))) for text in texts.to_pylist()]
            ids = np.frombuffer(b"".join(packed), np.int32)
            offsets = lengths_to_offsets([len(row) // ids.itemsize for row in packed])
            return pa.ListArray.from_arrays(offsets, ids)

        return encode_batch

    def decoder(self) -> Callable[[pa.ListArray], pa.BinaryArray]:
        """Create a function that decodes Arrow batches within a single task."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        tokens = pa.array(
            [piece.translate(UNICODE_TO_BYTE).encode("latin-1") for piece in pieces]
        )

        def decode_batch(id_lists: pa.ListArray) -> pa.BinaryArray:
            ids, offsets = flatten_lists(id_lists)
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens.take(ids)), b""
            )

        return decode_batch


class _PreTokenCache(dict):
    """Maps pre-tokens to packed token ids on demand, caching a bounded number of short ones."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_unicode(pre_token.encode())
        # An in-vocabulary pre-token encodes as one token, even if no merge sequence produces it.
        piece_id = self._processor.piece_to_id(piece)
        ids = self._processor.encode(piece) if piece_id == self._unknown else [piece_id]
        packed = np.array(ids, np.int32).tobytes()
        if (
            len(self) < PRE_TOKEN_CACHE_SIZE
            and len(pre_token) <= MAX_CACHED_PRE_TOKEN_LENGTH
        ):
            self[pre_token] = packed
        return packed


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_UNICODE)
