"""Byte-level BPE encoding and decoding with the `tiktoken` library and a local rank file."""

from base64 import b64decode
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.batches import apply_text_udf

# The GPT-2 pre-tokenization pattern. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a `SPLIT_PATTERN` match ends regardless of context: at the start of whitespace, and between a letter
# or digit and punctuation. Letters are limited to Latin, kana and Han characters present in every Unicode version.
_SAFE_BOUNDARY = r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[0-9A-Za-zぁ-んァ-ン一-龥])(?=[!-/:-@、。，])"

# tiktoken's regex engine overflows its stack on a run of about a million characters.
_MAX_PIECE_CHARS = 200_000


class Codec:
    """Encodes long texts in pieces of about `piece_chars` characters, splitting only where tokens are unaffected."""

    def __init__(self, rank_file_content: bytes, piece_chars: int = 32_768):
        lines = filter(None, map(bytes.split, rank_file_content.splitlines()))
        self._ranks = {b64decode(token): int(rank) for token, rank in lines}
        self._piece_chars = piece_chars
        self._encoding = self._encoding_with(SPLIT_PATTERN)
        self._unsplit_encoding = None

    def encode(self, text: str) -> np.ndarray:
        encoded_pieces = [
            token_ids
            for piece in self.pieces(text)
            for token_ids in self._encode_piece(piece)
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded_pieces]).view(np.int32)

    def decode(self, token_ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which may not be valid UTF-8. Raises KeyError for an unknown id."""
        offsets = range(0, len(token_ids), self._piece_chars)
        return b"".join(
            self._encoding.decode_bytes(token_ids[i : i + self._piece_chars].tolist())
            for i in offsets
        )

    def pieces(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > self._piece_chars:
            boundary = regex.search(_SAFE_BOUNDARY, text, pos=start + self._piece_chars)
            if boundary is None:
                break
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_piece(self, piece: str) -> Iterator[np.ndarray]:
        if len(piece) <= _MAX_PIECE_CHARS:
            yield self._encoding.encode_to_numpy(piece, disallowed_special=())
            return
        self._unsplit_encoding = self._unsplit_encoding or self._encoding_with(
            r"[\s\S]+"
        )
        ids_per_match = (
            self._unsplit_encoding.encode_ordinary(match[0])
            for match in regex.finditer(SPLIT_PATTERN, piece)
        )
        yield np.fromiter(chain.from_iterable(ids_per_match), np.uint32)

    def _encoding_with(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode(
    documents: DataFrame,
    rank_file: str,
    round_trip: bool = False,
    piece_chars: int = 32_768,
) -> DataFrame:
    """Tokenize the full `text` into `token_ids`. With `round_trip`, also add the bytes `decoded` from those ids.

    Special-token strings are treated as ordinary text. Null and empty texts produce no ids and decode to empty bytes.
    Duplicate rows are preserved, and empty input gives empty output. Input columns named like an output column are
    overwritten; all others are preserved. No shuffle is needed, and the rank file only has to exist on the driver.
    """
    if piece_chars < 1:
        raise ValueError("piece_chars must be positive")
    output_fields = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )

    def encode_texts(texts: pa.Array, codec: Codec) -> pa.Array:
        token_ids = [codec.encode(text) for text in texts.to_pylist()]
        decoded = (
            [pa.array(map(codec.decode, token_ids), pa.binary())] if round_trip else []
        )
        return pa.StructArray.from_arrays(
            [pa.array(token_ids, pa.list_(pa.int32())), *decoded], list(output_fields)
        )

    return_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in output_fields.items())}>"
    encoded = apply_text_udf(
        encode_texts,
        return_type,
        _codec_builder(documents, rank_file, piece_chars=piece_chars),
    )
    return documents.withColumns({name: encoded[name] for name in output_fields})


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, null if the array is null or has a null or unknown id.

    Returns bytes rather than text because a slice of a token sequence may end inside a multi-byte character.
    """
    build_codec = _codec_builder(df, rank_file)

    def decode_row(codec: Codec, token_ids: pa.Array | None) -> bytes | None:
        try:
            return (
                None
                if token_ids is None or token_ids.null_count
                else codec.decode(token_ids.to_numpy())
            )
        except (KeyError, OverflowError):
            return None

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = build_codec()
        for batch in batches:
            yield pa.array(
                (decode_row(codec, token_ids.values) for token_ids in batch),
                pa.binary(),
            )

    return df.withColumn("decoded", arrow_udf(decode_batches, "binary")("token_ids"))


def _codec_builder(
    df: DataFrame, rank_file: str, **options: int
) -> Callable[[], Codec]:
    rank_file_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )
    return lambda: Codec(rank_file_broadcast.value, **options)
