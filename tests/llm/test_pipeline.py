"""Every stage of the corpus pipeline, and all of them in a row, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, n_dropped int, epochs int, cut string, rest int"
SHARED_LINE = "Read more on our pages"
GOOD, BAD, COPIES, LEAKED, ODD = range(0, 40), range(40, 70), range(70, 74), range(74, 76), range(76, 79)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple:
    """The documents by id, and a folder with the tables that the stages read."""
    rng = random.Random(9)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ru", "te"], k=3)) for _ in range(300)]
    item = " ".join(rng.choices(words, k=30))
    texts = {i: " ".join(rng.choices(words, k=60)) for i in [*GOOD, *LEAKED]}
    texts |= {i: f"{texts[i]}\n{SHARED_LINE}" for i in range(12)}
    texts |= {i: " ".join(rng.choices(["!!!", "$$$", "###", "buy"], k=60)) for i in BAD}
    texts |= {i: texts[20] for i in COPIES} | {i: f"{texts[i]} {item} {texts[i]}" for i in LEAKED}
    texts |= dict(zip(ODD, [None, "", "\n"]))
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i == 5 else "en", "s", None, 7, 7, 7, "x", 7) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in GOOD)) for i in [*GOOD[::2], *BAD[::2]]], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, folder


def test_stages_do_their_part_and_keep_the_rest(spark, corpus):
    texts, folder = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in STAGES:
        found = stage(spark, docs, folder)
        assert found.columns == (docs.columns if name != "mix" else [*docs.columns, "epoch"])
        left[name] = {r.doc_id: r for r in found.collect()}
        assert all((r.n_lines, r.n_dropped, r.epochs, r.cut, r.rest) == (7, 7, 7, "x", 7) for r in left[name].values())
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert not set(left["quality"]) & set(BAD) and {*GOOD, *COPIES} <= set(left["quality"])
    assert sum(SHARED_LINE in (r.text or "") for r in left["lines"].values()) == 1 and len(left["lines"]) == len(texts)
    assert left["lines"][20].text == texts[20]
    assert set(texts) - set(left["near-duplicates"]) >= set(COPIES) and {*GOOD, *LEAKED} <= set(left["near-duplicates"])
    assert set(texts) - set(left["benchmark"]) == set(LEAKED)
    assert left["mix"] and set(left["mix"]) <= set(texts)


def test_the_whole_pipeline(spark, corpus):
    texts, folder = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and {r.doc_id for r in rows} <= set(GOOD)
    assert all(r.text == texts[r.doc_id] or r.doc_id < 12 for r in rows)
