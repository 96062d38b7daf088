"""Text statistics used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are not counted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.words import Words, from_lists, tokenize_whitespace

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in a window of eight that occurs twice or more, the first time included",
    "n_lines": "lines",
    "n_distinct_words": "different words",
    "n_doubled_words": "words that equal the word before",
    "n_plain_words": "words made of letters, apart from ordinary punctuation at their ends",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_stop_words": "very common function words",
    "n_sentence_ends": "words that end in a full stop, an exclamation mark or a question mark",
}

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by this are from
    der die das und den von zu mit ist des sich auf für im dem nicht ein eine
    le la les de des et un une du en que qui est pour dans par pas sur
    el la los las de y en que del un una por con para es se no
""".split()

_WINDOW_WORDS = 8


def with_measures(documents: DataFrame) -> DataFrame:
    """Add a column for each of `MEASURES`, computed over the full `text`. All are 0 for null or empty text."""
    measures = apply_text_udf(
        _compute_measures,
        f"struct<{', '.join(f'{name}: bigint' for name in MEASURES)}>",
    )
    return documents.withColumns({name: measures[name] for name in MEASURES})


def measure_ratio(measure: str, of: str = "n_words") -> Column:
    """Return the ratio of two measures, or 0 if both are 0."""
    return col(measure) / greatest(col(of), lit(1))


def _compute_measures(texts: pa.Array) -> pa.Array:
    words = tokenize_whitespace(texts)
    lines = from_lists(pc.split_pattern(texts, "\n"))
    vocabulary = words.vocabulary
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    counts = {
        "n_words": words.count(),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": lines.count() - lines.count_distinct(),
        "n_repeat_words": words.count(_in_repeated_window(words)),
        "n_lines": lines.count(),
        "n_distinct_words": words.count_distinct(),
        "n_doubled_words": words.count(repeats_previous),
        "n_plain_words": words.total(
            pc.match_substring_regex(vocabulary, r"^\pP?\pL[\pL\pM'’-]*\pP?$")
        ),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_stop_words": words.total(
            pc.is_in(pc.ascii_lower(vocabulary), pa.array(STOP_WORDS, vocabulary.type))
        ),
        "n_sentence_ends": words.total(
            pc.not_equal(pc.ascii_rtrim(vocabulary, ".!?"), vocabulary)
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in MEASURES], list(MEASURES)
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an 8-gram that occurs more than once in the same text.

    Each n-gram gets a collision-free id by pairing the ids of its halves, for n = 1, 2, 4, then 8. An n-gram can
    repeat only if both halves do, so the first iterations prune most candidates.
    """
    n_words = len(words.ids)
    starts = np.arange(n_words)
    keys = words.owners * len(words.vocabulary) + words.ids
    length = 1
    while True:
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if length == _WINDOW_WORDS:
            break
        id_by_start = np.full(n_words + length, -1)
        id_by_start[starts] = ngram_ids
        starts = starts[id_by_start[starts + length] >= 0]
        starts = starts[words.owners[starts] == words.owners[starts + length]]
        keys = id_by_start[starts] * n_words + id_by_start[starts + length]
        length = 2 * length
    is_covered = np.zeros(n_words, dtype=bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
