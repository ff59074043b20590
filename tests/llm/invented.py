"""Invented documents for the tests: made-up words, and rows of every odd kind."""

import random
import re

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    """The words of a text, one by one."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Sentences of made-up words."""
    out, start = [], True
    for _ in range(n):
        k = int(vocabulary * rng.random() ** 2)
        word = "".join("bdfgklmnprst"[k // 12 ** i % 12] + "aeiou"[(k + i) % 5] for i in range(3))
        out.append(word.capitalize() if start else word)
        start = rng.random() < 0.1
        out[-1] += "." if start else ""
    return " ".join(out)


def odd_rows(rng: random.Random) -> list[tuple]:
    """Nulls in every column, empty and blank texts, odd white space, a very long text, and repeats."""
    texts = [None, "", " \t\n ", "one", "two words\x0b\x0cthree\r\nfour", " joined by others", "Ünï çödé 漢字 и так",
             "12 34 !!", prose(rng, 30_000), prose(rng, 80), "same " * 60]
    rows = [(900 + i, t, "en", "odd", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[9], rows[9], (None, prose(rng, 70), "en", "odd", 1), (990, prose(rng, 70), None, None, None)]


def frame(spark, rows, schema=DOCUMENTS):
    return spark.createDataFrame(rows, schema)
