"""Exact token counts for texts of any length, using a tokenizer file from the `tokenizers` library.

Encoding takes about 100 times the text's size in memory, so very large texts are encoded in overlapping chunks.
Tokens near the edges of a chunk may be wrong, so chunks are merged only at a provably safe boundary:

- Pre-tokenization splits the text into *words* from left to right, and no token spans two words. Once a chunk shares
  a word start with the full text, their encodings match from that point until near the end of the chunk.
- The end of a chunk can truncate a word or special token, which can also change the preceding word. Word starts
  before the word in which this margin begins are unaffected.

If the overlap contains no safe word start common to both chunks, it is doubled. A word longer than a chunk is
therefore encoded in one piece, as correctness requires.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from tillhouse.llm.batches import apply_text_udf

# Maximum lookahead of a pre-tokenizer pattern past the end of a word, e.g. for the contractions 'll and 're.
_LOOKAHEAD_CHARS = 4


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` without inserted special tokens, padding or truncation.

    A special token already in the text counts as one token. Null and empty texts have 0 tokens, duplicate rows are
    kept, and empty input gives empty output. An existing `n_tokens` column is replaced; other columns are preserved.
    No shuffle is needed, and the tokenizer file only has to exist on the driver.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    count_fn = partial(
        _count_batch_tokens, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    return documents.withColumn(
        "n_tokens",
        apply_text_udf(count_fn, "long", lambda: load_tokenizer(definition.value)),
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON, disabling the steps that add or drop tokens or shift their offsets."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield one list of token ids per chunk. Concatenated, they equal the encoding of the full text."""

    def encode(start: int, end: int) -> Encoding:
        return tokenizer.encode(text[start:end], add_special_tokens=False)

    start, end, first_token = 0, chunk_chars, 0
    chunk = encode(start, end)
    next_start = end - overlap_chars
    while end < len(text):
        right = encode(next_start, end + chunk_chars)
        if split := _find_common_boundary(
            chunk, right, next_start - start, end - start - _boundary_margin(tokenizer)
        ):
            yield chunk.ids[first_token : split[0]]
            start, end, first_token = next_start, end + chunk_chars, split[1]
            chunk, next_start = right, end - overlap_chars
        else:
            end += end - next_start
            chunk = encode(start, end)
    yield chunk.ids[first_token:]


def _boundary_margin(tokenizer: Tokenizer) -> int:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return max(map(len, added_tokens), default=0) + _LOOKAHEAD_CHARS


def _find_common_boundary(
    left: Encoding, right: Encoding, right_start: int, safe_end: int
) -> tuple[int, int] | None:
    """Return each chunk's token index for the last safe word start where both have the same token, or None.

    `right` begins at character offset `right_start` of `left`. The unsafe margin of `left` begins at `safe_end`.
    """
    safe_starts = [
        item for item in _word_starts(left).items() if right_start < item[0] <= safe_end
    ][:-1]
    right_word_starts = _word_starts(right)
    left_ids = left.ids
    right_ids = right.ids
    for char_offset, left_token in reversed(safe_starts):
        right_token = right_word_starts.get(char_offset - right_start)
        if right_token is not None and left_ids[left_token] == right_ids[right_token]:
            return left_token, right_token
    return None


def _word_starts(chunk: Encoding) -> dict[int, int]:
    """Map each word's starting character offset to the index of its first token."""
    offsets = chunk.offsets
    return {
        offsets[token][0]: token
        for token in np.flatnonzero(np.diff(chunk.word_ids, prepend=-1)).tolist()
    }


def _count_batch_tokens(
    texts: pa.Array, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
) -> pa.Array:
    def count_text_tokens(text: str) -> int:
        if len(text) <= chunk_chars:
            return len(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])
        return sum(
            map(len, encode_in_chunks(tokenizer, text, chunk_chars, overlap_chars))
        )

    return pa.array(map(count_text_tokens, texts.to_pylist()), pa.int64())
