"""Small document tables for the tests; all text in them is made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """A documents table with doc_id 0, 1, ... for ``texts``."""
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


#: Texts that are null, empty, blank, wordless, accented, from outside the basic plane, and very long.
ODD_TEXTS = [
    None, "", " \t\n ", "?!", "x", "Ünïcode déjà-vu ΣΑΣ", "emoji 😀😀 text", "tab\tand hard space",
    "one two", words(1, 40_000), "q" * 300_000, "one two", None,
]
