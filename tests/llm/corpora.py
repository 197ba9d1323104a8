"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "ña", "ße", "é"]

# Internal and output column names of the operators, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = [
    "Block",
    "content",
    "count",
    "draw",
    "id",
    "key_0",
    "kept",
    "n_words",
    "origin",
    "part",
    "position",
    "route",
    "row",
    "score",
    "size",
    "start",
    "stratum",
    "text_hash",
    "weight",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random words of two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows that cover common edge cases.

    Includes null, empty, blank, very long and unusual texts, duplicate rows, and null and
    duplicate IDs.
    """
    duplicate_text = generate_text(901, 40)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "x",
        "\x00 \x00\x00 a b   🙂 漢字 é İ",
        "w" * 70_000,
        generate_text(902, 90_000),
        "again " * 300,
    ]
    rows = [(first_id + offset, text) for offset, text in enumerate(texts)]
    rows += [(first_id + 20, duplicate_text)] * 2 + [(first_id + 21, duplicate_text)]
    rows += [
        (first_id + 22, generate_text(903, 30)),
        (first_id + 22, f"{generate_text(904, 5)} {duplicate_text}"),
    ]
    return [
        *rows,
        (None, duplicate_text),
        (None, None),
        (-(2**63), generate_text(905, 25)),
        (2**63 - 1, duplicate_text),
    ]


def make_documents_df(
    spark, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows and add every column in `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})
