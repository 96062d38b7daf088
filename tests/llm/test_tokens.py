"""Compare token counts and byte-level BPE with the tokenizer libraries' output on unchunked text."""

from base64 import b64decode
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    collect_column,
    create_documents_df,
    create_edge_case_documents,
    prose,
)
from tests.tables import create_df
from tillhouse.llm.byte_bpe import SPLIT_PATTERN, Codec, decode, encode
from tillhouse.llm.queries import RANK_FILE, TOKENIZER_FILE, vocabulary_path
from tillhouse.llm.token_counts import count_tokens, load_tokenizer, encode_in_chunks

# Fragments that tokenise differently depending on the surrounding text.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x1c",
        "\u2028",
        "'",
        "'ll",
        "'s",
        "l",
        "re",
        "the",
        "A",
        "1",
        "23",
    ),
    *(
        "!",
        "...",
        "<|",
        "|>",
        "endoftext",
        "<|endoftext|>",
        "é",
        "e\u0301",
        "漢字",
        "。",
        "🙂",
        "a" * 40,
        " " * 40,
    ),
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), min_size=30, max_size=120).map(
    "".join
)


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return load_tokenizer(Path(vocabulary_path(name)).read_text(encoding="utf-8"))


@cache
def library_encoding() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_path(RANK_FILE)).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codec_cutting_everywhere() -> Codec:
    return Codec(Path(vocabulary_path(RANK_FILE)).read_bytes(), piece_chars=1)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(text=tricky_texts, chunk_size=st.integers(31, 90), overlap=st.integers(1, 30))
def test_chunked_encoding_matches_full_text_encoding(name, text, chunk_size, overlap):
    token_chunks = encode_in_chunks(tokenizer(name), text, chunk_size, overlap)
    assert [token_id for chunk in token_chunks for token_id in chunk] == tokenizer(
        name
    ).encode(text, add_special_tokens=False).ids


def test_overlap_expands_only_for_chunk_with_long_word():
    text = f"{prose(1, 500)} {'ab' * 2000} {prose(2, 5000)}"
    token_chunks = list(encode_in_chunks(tokenizer(), text, 500, 64))
    assert [
        token_id for chunk in token_chunks for token_id in chunk
    ] == tokenizer().encode(text).ids
    assert sum(len(chunk) > 500 for chunk in token_chunks) == 1


def test_count_tokens_handles_edge_case_rows(spark):
    counts_df = count_tokens(
        create_edge_case_documents(spark), vocabulary_path(TOKENIZER_FILE)
    )
    for row in assert_preserves_edge_case_rows(counts_df).values():
        assert row.n_tokens == len(tokenizer().encode(row.text or ""))


def test_counts_special_token_once_and_disables_truncation_and_padding(spark, tmp_path):
    fixed_length_tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    fixed_length_tokenizer.enable_truncation(2)
    fixed_length_tokenizer.enable_padding(length=2)
    fixed_length_tokenizer.save(str(tmp_path / "limited.json"))
    counts_df = count_tokens(
        create_documents_df(spark, ["<|endoftext|>", "a b c d"]),
        str(tmp_path / "limited.json"),
    )
    assert collect_column(counts_df, "n_tokens") == [1, 4]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=tricky_texts | st.text())
def test_splitting_at_every_safe_boundary_preserves_tokens(text):
    ids = codec_cutting_everywhere().encode(text)
    assert ids.tolist() == library_encoding().encode_ordinary(text)
    assert codec_cutting_everywhere().decode(ids) == text.encode()


def test_splits_text_without_spaces():
    assert max(map(len, codec_cutting_everywhere().pieces("漢字かな。" * 100))) == 5


def test_encodes_whitespace_run_too_long_for_tiktoken_to_split():
    ids = codec_cutting_everywhere().encode("a" + " " * 1_100_000 + "b")
    space_id, first_id, last_id = (
        library_encoding().encode_single_token(token) for token in (" ", "a", " b")
    )
    assert ids.tolist() == [first_id, *[space_id] * 1_099_999, last_id]


def test_round_trip_preserves_edge_case_rows(spark):
    encoded_df = encode(
        create_edge_case_documents(spark), vocabulary_path(RANK_FILE), round_trip=True
    )
    for row in assert_preserves_edge_case_rows(encoded_df).values():
        assert row.token_ids == library_encoding().encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_decode_returns_raw_bytes_or_null(spark):
    partial_char_ids = library_encoding().encode_ordinary("🙂")[:1]
    token_id_lists = [partial_char_ids, [], None, [None], [-1], [50_256]]
    tokens_df = create_df(
        spark, "doc_id int, token_ids array<int>", list(enumerate(token_id_lists))
    )
    assert collect_column(decode(tokens_df, vocabulary_path(RANK_FILE)), "decoded") == [
        b"\xf0\x9f",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_encode_then_decode_with_multilingual_rank_file(spark):
    texts = ["Grüße <|endoftext|> 漢字", ""]
    rank_path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    assert collect_column(
        decode(encode(create_documents_df(spark, texts), rank_path), rank_path),
        "decoded",
    ) == [text.encode() for text in texts]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), vocabulary_path(TOKENIZER_FILE)
        ).collect()
        == []
    )
    assert (
        encode(create_documents_df(spark, []), vocabulary_path(RANK_FILE)).collect()
        == []
    )
