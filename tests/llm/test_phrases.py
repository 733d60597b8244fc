"""Phrases against a plain count of all of them; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tripfare.llm import phrases
from tripfare.llm.phrases import collocations, count_pairs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows: list[tuple], max_words: int, min_count: int, top: int) -> list[tuple]:
    counts, found = defaultdict(Counter), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        inside = {q[i : i + size] for q, n in candidates.items() for size in range(2, len(q)) for i in range(len(q) - size + 1) if 100 * n >= 50 * f[q[i : i + size]]}
        rows = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                score, _, left, right = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i, phrase.decode(), -a, left, right, total, -score) for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def made_up_texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["the", "of", *("".join(rng.choices(["ka", "lo", "É", "Ru"], k=rng.randint(1, 3))) for _ in range(60))]
    common = [" ".join(rng.choices(words, k=rng.randint(2, 5))) for _ in range(12)]
    rows = []
    for i in range(400):
        parts = [rng.choice(common) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        rows.append(("".join(p + rng.choice([" "] * 8 + ["\t", ", ", ".", "\n", "  "]) for p in parts), ["en", "en", "de", None, "und"][i % 5]))
    return [*rows, (None, "en"), ("", "fr"), ("?!", "fr"), ("one", None), ("x " * 3000, "en"), rows[0], rows[0]]


def test_same_as_plain_count(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, w0 string").repartition(3)
    for max_words, min_count, top in ((3, 10, 2000), (4, 3, 25)):
        found = collocations(docs, max_words, min_count, top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, max_words, min_count, top)
    assert collocations(docs.limit(0)).count() == 0


def test_dense_and_sorted_tiles_agree(monkeypatch):
    rng = np.random.default_rng(2)
    left, right = (np.minimum(rng.geometric(0.01, 20_000), 900).astype(np.uint64) for _ in range(2))
    ranks = [np.where(side < 700, side.astype(np.int64), -1) for side in (left, right)]
    for dense_pairs in (1, 500, 10**9):
        monkeypatch.setattr(phrases, "DENSE_PAIRS", dense_pairs)
        example, counts = count_pairs(left, right, *ranks)
        assert {(left[i], right[i]): n for i, n in zip(example, counts)} == Counter(zip(left, right))
        assert len(example) == len(set(zip(left, right)))
