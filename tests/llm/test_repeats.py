"""Removal of repeated bytes and words against a plain count of all strings; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import frame
from tripfare.llm import repeats
from tripfare.llm.fm_index import drop_repeated_windows, repeated_windows
from tripfare.llm.suffix_dedup import drop_repeated_passages, repeated_strings, suffix_order


def plain_removal(texts: list, length: int) -> list[tuple]:
    """(what is left, symbols removed, runs removed) of each sequence of symbols."""
    count = Counter(tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
    found = []
    for text in texts:
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[tuple(text[i : i + length])] > 1:
                covered[i : i + length] = True
        runs = int(np.sum(covered & ~np.concatenate([[False], covered[:-1]])))
        found.append(([x for x, c in zip(text, covered) if not c], int(covered.sum()), runs))
    return found


@pytest.fixture(scope="module")
def texts(odd_texts) -> list[str | None]:
    """The odd texts with one passage in many different surroundings, and with rows repeated."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    around = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*odd_texts, *[f"{a} {passage} {b}" for a, b in zip(around, around[1:])], *odd_texts[:3], *odd_texts[:3]]


@pytest.mark.parametrize("common_places", [2, 10**9])
def test_bytes_equal_a_plain_count(spark, texts, monkeypatch, common_places):
    monkeypatch.setattr(repeats, "COMMON_PLACES", common_places)
    rows = drop_repeated_passages(frame(spark, texts).repartition(3)).collect()
    expected = plain_removal([(t or "").encode() for t in texts], 200)
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.kept, r.n_removed, r.n_spans) for r in rows} == {i: (bytes(left), *n) for i, (left, *n) in enumerate(expected)}


@pytest.mark.parametrize("common_places", [2, 10**9])
def test_words_equal_a_plain_count(spark, texts, monkeypatch, common_places):
    monkeypatch.setattr(repeats, "COMMON_PLACES", common_places)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    rows = drop_repeated_windows(frame(spark, texts).repartition(3)).collect()
    expected = plain_removal(words, 35)
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == {i: (" ".join(left), len(w), n) for i, (w, (left, n, _)) in enumerate(zip(words, expected))}


@pytest.mark.parametrize("operator", [drop_repeated_passages, drop_repeated_windows])
def test_rows_with_one_id_keep_their_own_texts(spark, operator):
    long, other = (" ".join(f"{name}{i}" for i in range(80)) for name in ("a", "b"))
    rows = spark.createDataFrame([(7, long, 1), (7, other, 2), (7, long, 3), (None, None, 4), (None, other, 5), (8, f"{long} end", 6)], "doc_id long, text string, key int")
    left = [(r.doc_id, (r[1] if isinstance(r[1], str) else r[1].decode()).strip()) for r in operator(rows).collect()]
    assert sorted(left, key=str) == sorted([(7, "")] * 3 + [(None, "")] * 2 + [(8, "end")], key=str)
    assert operator(rows.limit(0)).collect() == []


@pytest.mark.parametrize("repeated", [repeated_strings, repeated_windows])
def test_strings_of_random_stretches(repeated):
    rng = random.Random(1)
    for _ in range(150):
        letters, length = rng.choice([2, 3, 10, 50]), rng.randint(3, 9)
        base = rng.choices(range(letters), k=40)
        stretches = []
        for _ in range(rng.randint(1, 12)):
            n = rng.randint(length, length + 12)
            low = rng.randint(0, 40 - n)
            stretches.append(np.array(base[low : low + n] if rng.random() < 0.7 else rng.choices(range(letters), k=n), np.uint8))
        copies = np.array(rng.choices([1, 1, 1, 2], k=len(stretches)))
        count = Counter()
        for stretch, n in zip(stretches, copies):
            count.update({k: v * n for k, v in Counter(stretch[i : i + length].tobytes() for i in range(len(stretch) - length + 1)).items()})
        for stretch, flags in zip(stretches, repeated(stretches, copies, length)):
            assert flags.tolist() == [count[stretch[i : i + length].tobytes()] > 1 for i in range(len(stretch) - length + 1)]


def test_suffix_order_is_the_sorted_order():
    rng = np.random.default_rng(1)
    for high in (2, 5, 256):
        text = np.concatenate([rng.integers(0, high, 3000), np.zeros(51)]).astype(np.uint8)
        order = suffix_order(text, np.arange(0, 3001), 50)
        windows = [text[i : i + 50].tobytes() for i in order]
        assert sorted(order) == list(range(3001)) and windows == sorted(windows)
