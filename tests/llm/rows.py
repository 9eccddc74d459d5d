"""Small made-up documents: random words, copies with edits, and odd rows."""

import random

from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, node long, lines int, slot int"


def prose(rng, words, stems="ab bo cu di fe ga hu jo ka lu me ni".split()):
    return " ".join("".join(rng.choices(stems, k=rng.randint(1, 5))) for _ in range(words))


def documents(spark, texts, first=1, lang="xx"):
    """One row per text. key, node, lines and slot clash with names that the operations use inside."""
    rows = [(i, t, lang, "s", len(t or ""), "k", 1, 2, 3) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1):
    """Nulls, blanks, one word, repeats, a long text, near copies, and characters of several bytes."""
    rng = random.Random(seed)
    original = prose(rng, 120)
    near = original.split()
    near[60] = "changed"
    lines = "\n".join(prose(rng, 15) for _ in range(5))
    return [original, None, "", " \n\t", "word", "word", "one two three", original, " ".join(near), "é ü — ñandú 12", lines, lines + "\n" + prose(rng, 12),
            "again " * 300, prose(rng, 30_000), original.upper(), "\n".join(reversed(lines.split("\n"))), prose(rng, 300) + " " + original]


def empty(spark):
    return spark.createDataFrame([], StructType.fromDDL(SCHEMA))
