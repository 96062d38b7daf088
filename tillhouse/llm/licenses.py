"""Detect licence notices in documents using the Dice coefficient of word bigrams.

A notice is a small part of its document, so matching compares passages rather than whole texts. For a passage with `p`
bigrams and a template with `t`, of which `s` are shared, Dice is `2s / (p + t)`. It can reach `d` only if `p` is
between `t * d / (2 - d)` and `t * (2 - d) / d`, and `s` is at least that lower bound. This length filter prunes nearly
all (template, position) candidates before any coefficient is computed, with no false negatives.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.words import Words, lookup_indices, tokenize_alphanumeric

_ROUNDING_TOLERANCE = 1e-9
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
    }
)


class Notice(NamedTuple):
    license: str
    dice: float
    first_word: int
    n_words: int


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the `notices` found in `text`, best first, plus the best match's `license` and `dice` (null if none).

    `templates` maps each licence to its text variants, each at least two words long. Texts are tokenized into lowercase
    alphanumeric words, so line breaks, comment markers and the spelling "licence" do not affect matching. A notice
    spans `n_words` words from the zero-based index `first_word`. Among overlapping passages, the one with the highest
    count of shared minus unshared bigrams is reported. Ties are broken by earliest position, then by template order.

    Null and empty texts have no notices, and long texts are not truncated. Duplicate rows are preserved, and empty
    input produces empty output. Output columns overwrite input columns of the same name; all others are preserved.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    result_type = (
        "array<struct<license: string, dice: double, first_word: int, n_words: int>>"
    )
    notices = apply_text_udf(_Scanner(templates, min_dice).scan, result_type)
    best_match = get(notices, 0)
    return documents.withColumns(
        {
            "license": best_match["license"],
            "dice": best_match["dice"],
            "notices": notices,
        }
    )


def _tokenize_and_normalise(texts: pa.Array) -> Words:
    words = tokenize_alphanumeric(texts)
    return words._replace(
        vocabulary=pc.replace_substring(words.vocabulary, "licenc", "licens")
    )


class _Scanner:
    """Licence matcher that stores each template as a multiset of bigram ids, with its passage length bounds."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_dice: float):
        self.licenses = [name for name, variants in templates.items() for _ in variants]
        words = _tokenize_and_normalise(
            pa.array(
                [text for variants in templates.values() for text in variants],
                pa.string(),
            )
        )
        self.vocabulary = words.vocabulary
        self.min_dice = min_dice
        positions, codes = self._bigrams(words)
        self.codes, bigram_ids = np.unique(codes, return_inverse=True)
        self.bags = [
            Counter(bigram_ids[words.owners[positions] == idx].tolist())
            for idx in range(words.n_texts)
        ]
        self.sizes = words.count(positions)
        if not self.sizes.all():
            raise ValueError("a template needs at least two words")
        self.shortest = np.ceil(
            self.sizes * min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
        ).astype(int)
        self.longest = np.floor(
            self.sizes * (2 - min_dice) / min_dice + _ROUNDING_TOLERANCE
        ).astype(int)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_and_normalise(texts)
        positions, codes = self._bigrams(words)
        is_known = np.isin(codes, self.codes)
        positions = positions[is_known]
        bigram_ids = np.searchsorted(self.codes, codes[is_known])
        text_ends = np.cumsum(words.count())
        text_starts = text_ends - words.count()

        passages = []
        for template_idx, bag in enumerate(self.bags):
            mask = np.isin(bigram_ids, list(bag))
            passages += self._passages(
                template_idx,
                positions[mask],
                bigram_ids[mask],
                text_ends[words.owners[positions[mask]]],
            )

        notices = [[] for _ in range(len(texts))]
        is_covered = np.zeros(len(words.ids), dtype=bool)
        for _, start, template_idx, n_words, dice in sorted(passages):
            if not is_covered[start : start + n_words].any():
                is_covered[start : start + n_words] = True
                text_idx = words.owners[start]
                notices[text_idx].append(
                    Notice(
                        self.licenses[template_idx],
                        dice,
                        start - text_starts[text_idx],
                        n_words,
                    )
                )
        return pa.array(notices, pa.list_(_NOTICE_TYPE))

    def _bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and integer codes of bigrams whose words are both in the template vocabulary."""
        ids = lookup_indices(words.vocabulary, self.vocabulary).astype(np.int64)[
            words.ids
        ]
        positions = np.flatnonzero(
            (ids[:-1] >= 0) & (ids[1:] >= 0) & (words.owners[:-1] == words.owners[1:])
        )
        return positions, ids[positions] * len(self.vocabulary) + ids[positions + 1]

    def _passages(
        self,
        template_idx: int,
        hits: np.ndarray,
        bigram_ids: np.ndarray,
        text_ends: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the best match, if any, starting at each hit as (cost, start, template index, word count, Dice).

        `hits` holds the positions of the template's bigrams. Only passages that start and end on a hit need scoring.
        """
        template_size = int(self.sizes[template_idx])
        bag = self.bags[template_idx]
        window_ends = np.searchsorted(
            hits, np.minimum(hits + self.longest[template_idx], text_ends)
        )
        for hit_idx in np.flatnonzero(
            window_ends - np.arange(len(hits)) >= self.shortest[template_idx]
        ).tolist():
            start = int(hits[hit_idx])
            remaining = dict(bag)
            shared = 0
            matches = []
            window = slice(hit_idx, window_ends[hit_idx])
            for end, bigram_id in zip(
                hits[window].tolist(), bigram_ids[window].tolist()
            ):
                if remaining[bigram_id]:
                    remaining[bigram_id], shared, length = (
                        remaining[bigram_id] - 1,
                        shared + 1,
                        end - start + 1,
                    )
                    dice = 2 * shared / (length + template_size)
                    unshared = length + template_size - 2 * shared
                    if dice >= self.min_dice - _ROUNDING_TOLERANCE:
                        matches.append(
                            (unshared - shared, start, template_idx, length + 1, dice)
                        )
            if matches:
                yield min(matches)
