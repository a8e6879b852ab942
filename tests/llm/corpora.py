"""Synthetic documents for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "aa": "ka lo mi na tu re so va".split(),
    "bb": "schw ung ich erz pft eit ach örn".split(),
    "cc": "ба ре ми ду ко ше ны ля".split(),
}


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in one of three synthetic languages."""
    rng = Random(seed)
    words = (rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


LONG_TEXT = generate_text(300_000, seed=0)

# Rows of (doc_id, text, lang, source): nulls in every column, empty, blank and very long texts,
# duplicate texts with different IDs, and a fully duplicated row.
EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", "aa", "web"),
    (3, " \t\n\v\f\r", None, None),
    (4, "One", "aa", None),
    (5, LONG_TEXT, "aa", "books"),
    (6, generate_text(80, 1), "aa", "web"),
    (7, generate_text(80, 1), None, "books"),
    (8, generate_text(60, 2, "bb"), "bb", "web"),
    (8, generate_text(60, 2, "bb"), "bb", "web"),
    (None, generate_text(40, 3, "cc"), "cc", "web"),
    (9, "12 345 \N{GRINNING FACE} \x00 ...", "aa", ""),
    (-10, "x" * 20_000, None, "web"),
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "ids decoded spans score predicted lang_pred n_tokens size target copies weight count row kept "
    "node key label lot cell tokens component_id n_shingles held_out position input_0 a.b"
).split()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from texts (assigned sequential IDs) or ``(doc_id, text, lang, source)``."""
    rows = [
        row if isinstance(row, tuple) else (n, row, "aa", "web")
        for n, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or None) for row in rows], SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def words_of(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = words_of(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def edited(text: str, n_edits: int, rng: Random) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [f"e{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)
