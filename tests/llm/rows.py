"""Small made-up documents with the odd rows that every operator must take."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hilbert string, overlap string, lm string, key string, code int"


def texts(n: int = 60, seed: int = 3) -> list[tuple[int | None, str | None]]:
    """Random words with exact copies, near copies and a shared passage, then the odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(200)]
    passage = " ".join(rng.choices(words, k=50))
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(1, 150))
        if i % 5 == 1:
            text = rows[-1][1].split()
        if i % 5 == 2 and len(text) > 40:
            text = rows[-1][1].split()
            text[rng.randrange(len(text))] = "new"
        if i % 5 == 3:
            text[rng.randrange(len(text)) :] = passage.split()
        rows.append((i, " ".join(text)))
    run = "same " * 90
    odd = [None, "", " \t\n", "One", "one", "ONE. É", run, run + "end", rows[4][1].upper(), "x" * 5000, "long word " * 4000]
    rows += [(n + i, t) for i, t in enumerate(odd)]
    return [*rows, rows[5], rows[5], (None, "no id"), (None, None)]


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with nulls in the other columns and with names that operators use themselves."""
    full = [(i, t, None if (i or 0) % 7 == 0 else "en", f"s{(i or 0) % 3}", len(t) if t else None, "a", "b", "c", "d", 1) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
