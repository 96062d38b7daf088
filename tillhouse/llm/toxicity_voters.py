"""Labeling functions (voters) for toxicity: fixed lexicons, lexicons learned from labelled examples, and regexes.

A *term* is a lowercase word or a stem: a prefix of a longer word followed by `*`, which matches all its inflections.
When learning terms, a text is counted once per distinct inflection it contains. This keeps a stem that is common in
toxic texts from being rejected because one of its forms also appears in a few non-toxic ones.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tillhouse.llm.batches import apply_text_udf, slice_bounds
from tillhouse.llm.example_blocks import ENTRIES_TYPE, Block, BlockAggregator, in_blocks
from tillhouse.llm.words import (
    Words,
    distinct_pairs,
    lookup_indices,
    tokenize_alphanumeric,
)

# Abusive English words, by category. Other languages are covered by the learned lexicons.
LEXICONS = {
    "insult": (
        "cretin",
        "dumbass",
        "idiot",
        "idiots",
        "imbecile",
        "loser",
        "losers",
        "moron",
        "morons",
        "stupid",
    ),
    "contempt": (
        "despicable",
        "disgusting",
        "pathetic",
        "repulsive",
        "vile",
        "worthless",
    ),
    "dehumanising": ("filth", "scum", "scumbag", "subhuman", "trash", "vermin"),
    "profanity": ("asshole", "bastard", "bitch", "bullshit", "fuck", "fuck*", "shit"),
}

# Regular expressions for abusive phrases, matched case-insensitively.
PATTERNS = {
    "personal_attack": r"\byou(?:'re| are)? (?:an? |such an? |so )?(?:idiot|moron|loser|stupid|pathetic|worthless)\b",
    "threat": r"\b(?:i|we)(?:'ll| will) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
}

MAX_EXAMPLES = 20_000

_STEM_LENGTHS = (4, 6)
_DENSITY_THRESHOLD = 0.01
_MIN_PRECISION = 0.8
_MIN_SUPPORT = 2
_SUM_COLUMNS = ("uses", "toxic_uses", "unweighted_toxic_uses", "toxic_texts")
_TERM_SORT_KEYS = [
    ("toxic_uses", "descending"),
    ("uses", "ascending"),
    ("term", "ascending"),
]


@dataclass(frozen=True)
class Voters:
    """One voter per lexicon and pattern, plus two for lexicon match count and density. Each votes toxic or abstains."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [
            *self.lexicons,
            *self.patterns,
            "several_listed_words",
            "dense_listed_words",
        ]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def votes(self) -> Column:
        """Return the votes on the full `text` as a bitmask: bit `i` is set if the voter `names[i]` fires."""
        lexicons = [set(lexicon) for lexicon in self.lexicons.values()]
        terms = self.terms
        lexicon_masks = np.array(
            [[term in lexicon for term in terms] for lexicon in lexicons], dtype=bool
        )

        def compute_votes(texts: pa.Array) -> pa.Array:
            words = tokenize_alphanumeric(texts)
            positions, term_ids = find_terms(words, terms)
            n_matches = words.count(np.unique(positions))
            voter_flags = [
                *(words.count(positions[mask[term_ids]]) > 0 for mask in lexicon_masks),
                *(
                    pc.match_substring_regex(texts, pattern, ignore_case=True)
                    for pattern in self.patterns.values()
                ),
                n_matches >= 2,
                n_matches > _DENSITY_THRESHOLD * words.count(),
            ]
            return pa.array(
                sum(
                    np.asarray(flags).astype(np.int32) << bit
                    for bit, flags in enumerate(voter_flags)
                )
            )

        return apply_text_udf(compute_votes, "int")


def find_terms(words: Words, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term index of every term match."""
    term_ids = _term_indices(words.vocabulary, terms)[:, words.ids]
    form_indices, positions = np.nonzero(term_ids >= 0)
    return positions, term_ids[form_indices, positions]


def group_by_text(text_ids: np.ndarray, values: pa.Array, n_texts: int) -> pa.ListArray:
    """Group values into one list per text. The input must be sorted by `text_ids`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)).astype(np.int32), values
    )


def find_indicative_terms(examples: DataFrame) -> pa.Table:
    """Return (`term`, `uses`, `toxic_uses`) for terms that occur almost only in toxic examples, most frequent first.

    `examples` must have `text`, `weight` and `label`, the probability that the text is toxic.
    """
    schema = ", ".join(["term string", *(f"{name} double" for name in _SUM_COLUMNS)])
    partial_counts = examples.select(
        col("text").cast("string"), "label", "weight"
    ).mapInArrow(_count_terms, schema)
    counts = partial_counts.groupBy("term").agg(
        *(F.round(F.sum(name), 9).alias(name) for name in _SUM_COLUMNS)
    )
    # Smooth with a pseudocount of half a non-toxic occurrence, at the mean weight of the term's toxic occurrences.
    pseudocount = try_divide("toxic_uses", "unweighted_toxic_uses") / 2
    precision = try_divide("toxic_uses", col("uses") + pseudocount)
    indicative = counts.filter(
        (F.round(precision, 4) >= _MIN_PRECISION)
        & (F.round("toxic_texts", 3) >= _MIN_SUPPORT)
    )
    return (
        indicative.select("term", "uses", "toxic_uses")
        .toArrow()
        .sort_by(_TERM_SORT_KEYS)
    )


def learn_lexicons(
    examples: DataFrame, count: int, max_examples: int = MAX_EXAMPLES
) -> list[list[str]]:
    """Learn `count` disjoint lexicons from all rows of (`text`, `label`, optional `weight`).

    Each is a greedy set cover of the toxic texts. This excludes the benign words of a heavily duplicated toxic text,
    since its abusive words already cover it. One process holds about `max_examples` texts in memory at a time.
    """
    examples = (
        examples
        if "weight" in examples.columns
        else examples.withColumn("weight", lit(1.0))
    )
    candidates = find_indicative_terms(examples)
    terms = candidates["term"].to_pylist()
    non_toxic_uses = candidates["uses"].to_numpy() - candidates["toxic_uses"].to_numpy()
    costs = non_toxic_uses * _MIN_PRECISION / (1 - _MIN_PRECISION)

    def featurize(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        text_ids, term_ids, n_forms = _count_forms(
            words, _term_indices(words.vocabulary, terms)
        )
        entries = pa.StructArray.from_arrays(
            [term_ids, n_forms.astype(float)], ["column", "value"]
        )
        return group_by_text(text_ids, entries, len(texts))

    toxic_df = examples.filter("label = 1").select(
        apply_text_udf(featurize, ENTRIES_TYPE).alias("entries"), "label", "weight"
    )
    lexicons = []
    with in_blocks(toxic_df, len(terms), max_examples) as aggregate:
        for _ in range(count):
            selected_ids = list(_greedy_cover(aggregate, costs))
            costs[selected_ids] = np.inf
            lexicons.append([terms[index] for index in selected_ids])
    return lexicons


def _greedy_cover(aggregate: BlockAggregator, costs: np.ndarray) -> Iterator[int]:
    """Greedily yield term indices while the best term's marginal coverage minus its cost is at least `_MIN_SUPPORT`."""
    is_selected = np.zeros(len(costs), dtype=bool)

    def count_uncovered_uses(block: Block) -> np.ndarray:
        return block.features.transposed_times(
            block.counts * (block.features.times(is_selected) == 0)
        )

    while not is_selected.all():
        gains = np.round(aggregate(count_uncovered_uses) - costs, 6)
        best = int(np.argmax(gains))
        if gains[best] < _MIN_SUPPORT:
            return
        yield best
        is_selected[best] = True


def _term_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and one array of stems per stem length, with nulls where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.utf8_replace_slice(vocabulary, stem_length, 2**31, "*")
        for stem_length in _STEM_LENGTHS
    ]
    return [
        vocabulary,
        *(
            pc.if_else(pc.greater(lengths, n), stem, None)
            for n, stem in zip(_STEM_LENGTHS, stems)
        ),
    ]


def _term_indices(vocabulary: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return the index in `terms` of each form from `_term_forms`, or -1 if not found."""
    term_array = pa.array(terms, pa.string())
    return np.array(
        [lookup_indices(form, term_array) for form in _term_forms(vocabulary)]
    )


def _count_forms(
    words: Words, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of (text index, term index, number of distinct words matching the term), sorted by text."""
    text_ids, word_ids = distinct_pairs(words.owners, words.ids)
    term_ids = term_indices[:, word_ids]
    pairs, counts = np.unique(
        (text_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-term partial sums of `_SUM_COLUMNS` for each slice of the examples."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            words = tokenize_alphanumeric(batch["text"][start:end].fill_null(""))
            forms = _term_forms(words.vocabulary)
            encoded = pa.concat_arrays(forms).dictionary_encode()
            indices = encoded.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)
            text_ids, term_ids, n_forms = _count_forms(words, indices)
            labels, weights = (
                batch[name][start:end].to_numpy()[text_ids]
                for name in ("label", "weight")
            )
            contributions = (
                weights * n_forms,
                weights * labels * n_forms,
                labels * n_forms,
                labels,
            )
            sums = (
                np.bincount(term_ids, values, len(encoded.dictionary)).astype(float)
                for values in contributions
            )
            yield pa.record_batch([encoded.dictionary, *sums], ["term", *_SUM_COLUMNS])
