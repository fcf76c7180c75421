"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ba be bi do du fa ge ki lo ma mé ne ña or pu ra si tö un ve".split()
# Names that the operators use for their temporary columns.
CONFLICTING_COLUMNS = "row key name place share block cell rate fingerprint length score label words mentions bytes norm".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n",
    "one",
    "Ünï çödé\u00a0текст 文字 🙂",
    "nul\x00byte",
    "x" * 9000,
    "it's\n\n  done.\r\n",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random pseudo-words in which n-grams rarely repeat."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark, rows: list, parts: int = 3) -> DataFrame:
    """Build a DataFrame from texts or (id, text) pairs, with extra columns to expose name collisions."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = spark.createDataFrame(pairs, "doc_id long, text string").repartition(parts)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
