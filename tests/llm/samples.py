"""Small invented texts for the corpus tests; none of it is real."""

from __future__ import annotations

import random
import re

WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ra", "so", "ti") for b in ("n", "r", "st", "l", "é", "ck")]
# The word pattern of the corpus operators, for brute-force comparisons.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_documents(spark):
    """NULL, empty, long, repeated and copied texts beside columns named like the operators' own."""
    rng = random.Random(5)
    copy = prose(rng, 120)
    rows = [
        (1, None, 0.5), (2, "", None), (3, copy, 0.5), (4, copy, 0.5), (5, prose(rng, 60_000), 1.0),
        (6, "one\ntwo", 1.0), (6, "one\ntwo", 1.0), (None, copy, None), (8, "\n\n  \n", 2.0),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score double").selectExpr(
        "doc_id", "text", "score", "'x' AS id", "1 AS block", "2 AS fingerprint", "3 AS found", "'t' AS _text"
    )
