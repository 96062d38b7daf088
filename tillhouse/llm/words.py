"""Tokenize a batch of texts into flat arrays for vectorized word counting."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Dictionary-encoded words in input order. Word `i` is `vocabulary[ids[i]]` and belongs to text `owners[i]`."""

    n_texts: int
    owners: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally filtered by a boolean mask or an array of positions."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)

    def total(self, values: pa.Array) -> np.ndarray:
        """Sum `values` over the words of each text, given one number or boolean per vocabulary entry."""
        weights = values.to_numpy(zero_copy_only=False)[self.ids]
        return np.bincount(self.owners, weights, self.n_texts).astype(np.int64)

    def count_distinct(self) -> np.ndarray:
        text_ids, _ = distinct_pairs(self.owners, self.ids)
        return np.bincount(text_ids, minlength=self.n_texts)


def from_lists(lists: pa.ListArray) -> Words:
    """Build `Words` from one list of strings per text, dropping empty and whitespace-only strings."""
    strings = lists.flatten()
    is_non_blank = pc.and_not(pc.not_equal(strings, ""), pc.ascii_is_space(strings))
    encoded = strings.filter(is_non_blank).dictionary_encode()
    text_ids = pc.list_parent_indices(lists).filter(is_non_blank)
    return Words(
        len(lists), text_ids.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    return from_lists(pc.ascii_split_whitespace(texts))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters and digits."""
    return tokenize_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")
    )


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two index arrays, in ascending order. Indices must be below 2 ** 31."""
    packed = np.sort(first.astype(np.int64) << 32 | second)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def lookup_indices(strings: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each string in `value_set`, or -1 if not found."""
    return pc.index_in(strings, value_set.cast(strings.type)).fill_null(-1).to_numpy()
