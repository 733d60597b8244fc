"""Operators on texts against brute-force versions, on small made-up documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_similar
from tests.llm.conftest import frame
from tripfare.llm import context_tree, jaccard_join
from tripfare.llm.context_tree import count_texts, gram_scores, score_texts
from tripfare.llm.decontamination import benchmark_overlaps, best_stretch, drop_contaminated
from tripfare.llm.fingerprints import containment, distinct_shingles, merge_sketches, resemblance, sketch
from tripfare.llm.jaccard_join import signatures, similar_groups
from tripfare.llm.line_dedup import drop_repeated_lines
from tripfare.llm.tables import stored
from tripfare.llm.words import block_words, text_blocks

SPACE = " \t\n\x0b\x0c\r"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_words_are_hashed_alike_wherever_they_stand():
    texts = ["One two\tTHREE", None, "", "three", " two\n", "é one"]
    found = {}
    for block in text_blocks(pa.array(texts), max_bytes=5):
        words = block_words(block)
        for i in range(len(block.offsets) - 1):
            found[block.first + i] = words.hashes[words.offsets[i] : words.offsets[i + 1]].tolist()
    one, two, three = found[0]
    assert found[1] == found[2] == []
    assert found[3] == [three] and found[4] == [two] and found[5][1] == one


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_equal_all_pairs(spark, odd_texts, size, percent):
    sets = [shingles(t, size) for t in odd_texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: root.index(r) for r in root}
    rows = similar_groups(frame(spark, odd_texts), size, percent).collect()
    assert {tuple(r) for r in rows} == {(i, len(s), least[root[i]]) for i, s in enumerate(sets)}
    assert len(rows) == len(sets)


@pytest.mark.parametrize(("size", "percent"), [(4, 80), (6, 85), (9, 80), (20, 80)])
def test_unrelated_small_sets_share_no_signature(size, percent):
    rng = np.random.default_rng(size)
    signed = Counter(s for _ in range(3000) for s in set(signatures(rng.integers(0, 2**63, size).astype(np.uint64), percent).tolist()))
    assert max(signed.values()) == 1


@pytest.mark.parametrize(("size", "percent"), [(4, 80), (5, 80), (8, 80), (7, 85), (13, 80)])
def test_linked_small_sets_share_a_signature(size, percent):
    rng = np.random.default_rng(size)
    for _ in range(2000):
        whole = rng.integers(0, 2**63, size + 1).astype(np.uint64)
        left, right = whole[:size], whole
        if 100 * size >= percent * (size + 1):
            assert set(signatures(left, percent)) & set(signatures(right, percent))


@pytest.mark.parametrize("keep_first", [True, False])
def test_lines_equal_a_plain_count(spark, odd_texts, keep_first):
    keys = [[lower(line).strip(SPACE) for line in (t or "").split("\n")] for t in odd_texts]
    documents = Counter(k for doc in keys for k in set(doc))
    seen, expected = set(), {}
    for i, (text, doc) in enumerate(zip(odd_texts, keys)):
        kept = []
        for line, key in zip((text or "").split("\n"), doc):
            if not key or documents[key] < 3 or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        expected[i] = (len(doc), len(doc) - len(kept), "\n".join(kept))
    rows = drop_repeated_lines(frame(spark, odd_texts), 3, keep_first).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in rows} == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_rows_keep_the_same_lines(spark, odd_texts, keep_first):
    docs = frame(spark, odd_texts)
    once = {r.doc_id: r for r in drop_repeated_lines(docs, 3, keep_first).collect()}
    twice = drop_repeated_lines(docs.union(docs), 3, keep_first).collect()
    assert len(twice) == 2 * len(once)
    assert all(r == once[r.doc_id] for r in twice)


def test_sketches_estimate_set_sizes_and_overlaps(spark, odd_texts):
    sets = [shingles(t, 5) for t in odd_texts]
    docs = frame(spark, odd_texts).select("doc_id", sketch(F.col("text")).alias("sketch"))
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("b.doc_id >= a.doc_id"))
    a, b = F.col("a.sketch"), F.col("b.sketch")
    for row in pairs.select("a.doc_id", "b.doc_id", resemblance(a, b), containment(a, b), distinct_shingles(a)).collect():
        x, y = sets[row[0]], sets[row[1]]
        error = 0.0 if len(x) < 256 and len(x | y) <= 256 else 0.15
        assert row[2] == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=error + 1e-9)
        assert row[3] == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=2 * error + 1e-9)
        assert row[4] == pytest.approx(len(x), rel=0.3 if len(x) >= 256 else 1e-9)


def test_merged_sketch_is_the_sketch_of_the_whole(spark, odd_texts):
    docs = frame(spark, odd_texts).select("source", F.explode_outer(sketch(F.col("text"), 10**6)).alias("h"))
    whole = {r.source: sorted(r.h)[:256] for r in docs.groupBy("source").agg(F.collect_set("h").alias("h")).collect()}
    parts = frame(spark, odd_texts).select("source", sketch(F.col("text")).alias("sketch"))
    assert {r.source: list(r.sketch) for r in merge_sketches(parts, ["source"]).collect()} == whole


def test_benchmark_passages_are_found_despite_replaced_words(spark, odd_texts):
    item = " ".join(f"item{i}" for i in range(40)).split()
    replaced = [w if i % 7 else "other" for i, w in enumerate(item)]
    short = ["only", "eight", "words", "are", "in", "this", "short", "item"]
    texts = [*odd_texts, *(f"before it {' '.join(x)} and after" for x in (item, replaced, item[10:28], item[:8], short, item[::-1]))]
    first = len(odd_texts)
    items = spark.createDataFrame([(1, " ".join(item).upper(), "x"), (2, " ".join(short), "x"), (3, None, "x"), (None, "a b", "x")], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(frame(spark, texts), items).collect()}
    assert set(found) == {(first, 1), (first + 1, 1), (first + 2, 1), (first + 4, 2)}
    assert found[first, 1][2:] == (2, 40, 40)
    assert found[first + 1, 1][2:] == (3, 34, 30)  # going on to the end would gain nothing
    clean = drop_contaminated(frame(spark, texts), items)
    assert clean.columns == frame(spark, texts).columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_passages_of_short_runs_are_found(spark):
    item = [f"item{i}" for i in range(25)]
    texts = [" ".join(["before", *item[:11], "x", "y", "z", *item[14:], "after"]), " ".join([*item[:11], *"vwxyz", *item[16:20]])]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlaps(frame(spark, texts), items).collect()] == [(0, 1, 1, 25, 22)]


def test_all_texts_of_a_benchmark_id_are_found(spark):
    passages = [" ".join(f"{name}{i}" for i in range(20)) for name in ("first", "second", "third")]
    items = spark.createDataFrame([(1, p) for p in [*passages, passages[0]]], "item_id long, text string")
    assert sorted(tuple(r) for r in benchmark_overlaps(frame(spark, passages), items).collect()) == [(i, 1, 0, 20, 20) for i in range(3)]


def test_best_stretch_is_found_whenever_one_meets_both_limits():
    rng, item = np.random.default_rng(3), np.arange(1, 31)
    for _ in range(500):
        equal = rng.random(30) < rng.choice([0.6, 0.75, 0.85])
        sums = np.concatenate([[0], np.cumsum(equal)])
        fits = {(i, j - i, int(sums[j] - sums[i])) for i in range(30) for j in range(i + 1, 31) if sums[j] - sums[i] >= 12 and 5 * (sums[j] - sums[i]) >= 4 * (j - i)}
        found = best_stretch(np.where(equal, item, 0), item, 0, 12, 0.8)
        assert found in fits if fits else found is None


def test_a_row_delivered_twice_stays_once(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in ("a", "b", "a")]
    docs = frame(spark, texts)
    kept = keep_one_of_similar(spark, docs.unionAll(docs), "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_shared_passages_do_not_gather_documents(spark, monkeypatch):
    """Each made-up text shares a passage with the next, so chance matches chain them all; few whole sets may be compared."""
    rng, compared = random.Random(8), []

    def counted(df, name):
        table = stored(df, name)
        if name == "similar-candidates":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(81)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:])]
    near = [f"{passages[0]} {passages[1]} {word}" for word in ("one", "two", "three")]
    rows = {r.doc_id: r.component_id for r in similar_groups(frame(spark, texts + near)).collect()}
    assert rows == {i: i if i < 80 else 0 for i in range(83)}
    assert sum(compared) <= 20


def test_groups_are_joined_by_any_link_between_them(spark, monkeypatch):
    """Each made-up text differs from the next in a few words, so the last ones are linked with the first only by the chain."""
    monkeypatch.setattr(jaccard_join, "FIRST_PAIRS", 1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[8 * i : 8 * i + 160]) for i in range(30)]
    assert {r.component_id for r in similar_groups(frame(spark, texts)).collect()} == {0}


def test_pairs_of_many_variants_are_not_listed(spark, monkeypatch):
    """Made-up variants of one text share signatures but are too different to be linked, except for the last two."""
    near, listed = jaccard_join._near, []

    def counted(pairs, keepers, min_percent):
        listed.append(pairs.count())
        return near(pairs, keepers, min_percent)

    monkeypatch.setattr(jaccard_join, "_near", counted)
    monkeypatch.setattr(jaccard_join, "LISTED_SETS", 4, raising=False)
    monkeypatch.setattr(jaccard_join, "BLOCK_OUTLINES", 30, raising=False)
    variants = []
    for i in range(120):
        words = [f"w{j}" for j in range(300)]
        for j in random.Random(i).sample(range(300), 9):
            words[j] = f"new{i}x{j}"
        variants.append(" ".join(words))
    variants.append(variants[-1] + " end")
    rows = {r.doc_id: r.component_id for r in similar_groups(frame(spark, variants)).collect()}
    assert rows == {i: min(i, 119) for i in range(121)}
    assert sum(listed) <= 10 * len(variants)


@pytest.mark.parametrize("operator", [similar_groups, drop_repeated_lines])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(frame(spark, ["x"]).limit(0)).collect() == []


def test_base_score_and_context_tree(spark, odd_texts):
    texts = odd_texts * 4
    rows = score_texts(frame(spark, texts), F.col("doc_id") % 5 != 0).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts]
    counts = Counter(w for i, doc in enumerate(tokens) if i % 5 for w in doc)
    total = sum(counts.values())
    by_id = defaultdict(lambda: None, {r.doc_id: r for r in rows})
    for i, doc in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in doc)
        row = by_id[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(doc), sum(w in counts for w in doc), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert len(rows) == len(texts)


def test_byte_probabilities_sum_to_one(spark, odd_texts):
    counts = count_texts(frame(spark, odd_texts), F.lit(True))[0]
    pasts = [sum(ord(c) << 8 * (i + 1) for i, c in enumerate(reversed(context))) for context in ("lo m", "\n\n\n\n", "zzzz", "the ")]
    wanted = spark.createDataFrame([(past | byte, 0, 0) for past in pasts for byte in range(256)], "key long, n long, uses long")
    grams = counts.unionAll(wanted).groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))
    log10 = {r.key: r.log10 for r in gram_scores(grams).collect()}
    for past in pasts:
        assert sum(10 ** log10[past | byte] for byte in range(256)) == pytest.approx(1.0, abs=1e-4)


def tree_log10(train: list[bytes], text: bytes) -> float:
    """log10 probability of ``text`` by a context tree in plain dictionaries."""

    def decisions(data: bytes):
        padded = b"\n" * 5 + data
        for i in range(5, len(padded)):
            for j in range(8):
                yield padded[i - 5 : i], (j, padded[i] >> (8 - j)), padded[i] >> (7 - j) & 1

    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for data in train:
        for past, path, bit in decisions(data):
            for depth in range(6):
                counts[past[5 - depth :], path][bit] += 1
                if depth:
                    longer[past[6 - depth :], path].add((past[5 - depth :], path))

    def own(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def weighted(node):
        return np.logaddexp(own(node), sum(map(weighted, longer[node]))) - math.log(2) if len(node[0]) < 5 else own(node)

    total = 0.0
    for past, path, bit in decisions(text):
        one = None
        for depth in range(5, -1, -1):
            node = past[5 - depth :], path
            if node in counts:
                estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                stop = 1.0 if one is None else 1 / (1 + math.exp(min(sum(map(weighted, longer[node])) - own(node), 700)))
                one = estimate if one is None else stop * estimate + (1 - stop) * one
        one = 0.5 if one is None else one
        total += math.log10(one if bit else 1 - one)
    return total


@pytest.mark.parametrize("common", [1 << 20, 300, 0])
def test_scores_use_every_context_however_few_values_are_sent_to_tasks(spark, odd_texts, monkeypatch, common):
    monkeypatch.setattr(context_tree, "COMMON_GRAMS", common)
    monkeypatch.setattr(context_tree, "COMMON_WORDS", common)
    texts = [*odd_texts[:12], "", None, "one two three"]
    plain = [" ".join(re.findall(r"[^\x20\x09-\x0D]+", lower(t))).encode() + b"\n" for t in texts]
    docs = frame(spark, texts).unionAll(frame(spark, texts[:1]))  # a row delivered twice is scored twice
    rows = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    expected = [tree_log10([t for i, t in enumerate(plain) if i % 3], text) for text in plain]
    assert sorted(r.doc_id for r in rows) == [0, *range(len(texts))]
    for row in rows:
        assert row.score == pytest.approx(expected[row.doc_id], rel=1e-5)


def test_values_sent_to_tasks_are_bounded_at_any_count(spark):
    counts = spark.range(5000).select((F.col("id") + 2000).alias("n"))
    least = context_tree._least_count(counts, "n", 1000)
    assert 500 < counts.where(F.col("n") >= least).count() <= 1000


def test_subtrees_stay_whole_when_batches_split_them(monkeypatch):
    monkeypatch.setattr(context_tree, "GROUP_GRAMS", 5)
    keys = np.repeat(np.arange(6), [1, 9, 2, 1, 4, 3]) * 256 + np.arange(20) % 256
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i : i + 3])] * 3, ["key", "n", "uses"]) for i in range(0, 20, 3)]
    parts = [part[0] for part in context_tree._subtrees(iter(batches))]
    assert len(parts) > 1 and np.concatenate(parts).tolist() == keys.tolist()
    assert sum(len(set(part >> 8)) for part in parts) == 6
