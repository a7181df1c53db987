"""Small made-up documents that hold the odd cases all corpus operators must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "é", "sch", "X"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def odd_documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Plain texts, a null one, empty and blank ones, a very long one, copies, repeated rows, and rows without id or source."""
    rng = random.Random(seed)
    rows = [(at, sentence(rng, rng.randint(1, 120)), "en", f"s{at % 3}", 0) for at in range(count)]
    long_text = sentence(rng, 30_000)
    rows += [(100, None, None, None, None), (101, "", "en", "s0", 0), (102, " \t\n ", "en", "s0", 4), (103, long_text, "en", "s1", len(long_text)),
             (104, rows[3][1].upper(), "en", "s2", 0), (105, rows[3][1], "en", None, 0), (106, "É" + rows[3][1], "en", None, 0),
             rows[5], rows[5], (None, rows[6][1], "en", "s1", 0), (None, "only here", "en", "s1", 0), (7, "same id, other text", "en", "s1", 0)]
    return rows


def documents(spark, rows=None, clashing: bool = False):
    docs = spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
    if clashing:  # names that the operators use for columns of their own
        for name in ("document", "place", "id", "toxicity", "text_hash", "text_sha256", "kept", "shards", "component_id"):
            docs = docs.selectExpr("*", f"'mine' AS {name}")
    return docs
