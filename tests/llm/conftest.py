"""Documents for the corpus tests; all texts here are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash long, id string"


def frame(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Documents with nulls in other columns, and with columns named like ones that operators use inside."""
    rows = [(first + i, t, None if i % 3 else "en", f"s{i % 2}", None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Random prose with copies, near-copies, shared passages, repeated lines and odd texts."""
    rng = random.Random(5)
    words = ["the", "of", "and", *("".join(rng.choices(["ka", "lo", "mi", "té", "ru", "Zo"], k=rng.randint(1, 4))) for _ in range(900))]

    def prose(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" "] * 9 + ["\n"]) for _ in range(n))

    texts: list[str | None] = [prose(rng.randint(1, 300)) for _ in range(40)]
    passage, line = prose(60), "  Shared LINE of text "
    texts += [prose(50) + passage + prose(40) for _ in range(4)]
    texts += [texts[3], texts[3], texts[44 - 1]]
    for i in (1, 5, 7, 9):
        changed = texts[i].split(" ")
        for _ in range(max(1, len(changed) // 60)):
            changed[rng.randrange(len(changed))] = "other"
        texts += [" ".join(changed), " ".join(changed[2:])]
    texts += [f"{line}\n{prose(8)}\n{line.strip().lower()}\n" for _ in range(5)]
    texts += [None, "", " ", "\n\n", "one", "one two three", "One two  three", "ab " * 400, "a" * 700, "b\x00" * 300, "é" * 300, prose(9000)]
    return texts
