"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba ke lo mi nu pra sel tol vin wex yor zam é ño".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "hash",
    "bucket",
    "position",
    "seed",
    "words",
    "label",
    "_salt",
    "_listed",
    "a.b c",
]


def prose(seed: int, n_words: int = 80) -> str:
    """Generate sentences that mix synthetic words with English function words."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [16, 1, 2])[0])
    return " ".join(words)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways, selected by `seed`."""
    words = prose(seed).split()
    variants = (
        " ".join(word + "#$%" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:20] for _ in range(4)),
    )
    return variants[seed % len(variants)]


def insert_words(text: str, extra_words: Iterable[str], seed: int = 0) -> str:
    rng, words = Random(seed), text.split()
    for word in extra_words:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, label int", list(rows))


EDGE_CASE_ROWS = [
    (9001, None, "en", "site0", None),
    (9002, "", None, None, 0),
    (9003, " \t\n", "en", "site0", 3),
    (None, prose(9004), "en", None, -1),
    (None, None, None, None, None),
    (9005, prose(9005), "en", "site1", 400),
    (9005, prose(9005), "en", "site1", 400),
    (9006, prose(9006), "fr", "site1", 400),
    (9006, prose(9007), "fr", "site1", 400),
    (-(2**63), "Ünï\x00cödé İ 漢字 🙂\u00a0text", "zz", "", 2**62),
    (2**63 - 1, prose(9008, 100_000), "en", "site2", 600_000),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, blank and very long texts, duplicate rows and IDs, and conflicting column names."""
    return create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_preserves_edge_case_rows(df: DataFrame) -> dict:
    """Assert that `df` has exactly the edge-case rows, with input columns unchanged. Return its rows by `doc_id`."""
    rows = df.collect()
    assert Counter(tuple(row[:5]) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return {row.doc_id: row for row in rows}


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]
