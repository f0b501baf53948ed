"""Small tables that the tests of the corpus operators share; all texts are made up."""

from __future__ import annotations

import random

ODD = [None, "", " ", "\n\n", "a", "Ünï çödé\t\x00 \U0001f600", "x" * 30_000, "12 34 !?", "same text again", "same text again", "one  two\r\nthree "]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, digest string, rank int, shard string, length string"


def documents(spark, texts, langs=None):
    """A documents table with further columns whose names the operators use themselves."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], None, None, "d", 1, "s", "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed: int, count: int, letters: str = "abcdefgh") -> str:
    """``count`` made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(count))
