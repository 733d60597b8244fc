"""The classifier, source mixing, page text and preference formatting on small made-up inputs."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import frame
from tripfare.llm.html_text import main_text, text_blocks, train_block_tree
from tripfare.llm.mixing import mix_sources
from tripfare.llm.preference_chat import format_preferences
from tripfare.llm.quality import fit_quality_model


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(3)
    words = ["river", "stone", "quiet", "morning", "letter", "window", "paper", "garden"]
    texts = [" ".join(rng.choice(words) + ("!!" if i % 2 else "") for _ in range(30)) for i in range(120)] + [None, ""]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(200, None)], "doc_id long, quality int")
    docs = frame(spark, texts)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", fit_quality_model(docs, labels).score("text").alias("score")).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(80, 120))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    unlabelled = fit_quality_model(docs, labels.limit(0)).score("text")
    assert {r[0] for r in docs.select(unlabelled).collect()} == {0.5}


def test_mix_gives_shortages_to_siblings_first(spark):
    rows = [(i, lang, source) for i, (lang, source) in enumerate([("en", "a")] * 10 + [("en", "b")] * 90 + [("de", "c")] * 100 + [(None, None)] * 40)]
    docs = spark.createDataFrame([*rows, (None, "en", "a")], "doc_id long, lang string, source string")
    weights = {"lang": {"en": 2.0, "de": 1.0, "": 1.0}}
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(docs, levels, F.lit(10), weights, budget_share=0.5, max_epochs=2)
    counts = {(r.lang, r.source): r["count"] for r in mixed.groupBy("lang", "source").count().collect()}
    # 120 documents: 60 for en, of which a can give 20 in two epochs and b gives the rest; 30 each for the others.
    assert counts == {("en", "a"): 20, ("en", "b"): 40, ("de", "c"): 30, (None, None): 30}
    assert mixed.distinct().count() == 120
    assert mix_sources(docs.limit(0), levels, F.lit(10), weights).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        '<header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-banner"><p>We use cookies on this site.</p></div>'
        "<article><h1>Title &amp; more</h1><script>var x = '</p>'</script><p>First\n  paragraph with <b>bold</b> text.<p>Short.</article>"
        '<aside>Other stories</aside><div class="comments"><p>A reader wrote this long comment about it.</p></div><footer>Contact</footer>'
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>"), (5, page[: page.index("</article>")])], "page_id long, html string")
    text = {r.page_id: r.text for r in pages.select("page_id", main_text("html", train_block_tree(spark)).alias("text")).collect()}
    article = "Title & more\nFirst paragraph with bold text.\nShort."
    assert text == {1: article, 2: "", 3: "", 4: "", 5: article}


STORY = "<h1>A story</h1><p>It was a dark night and nobody was there.</p>"
STORY_TEXT = "A story\nIt was a dark night and nobody was there."


def test_main_text_of_pages_with_odd_or_neutral_markup(spark):
    pages = [
        f'<article class="post social-science">{STORY}</article>',
        f'<main id="share-prices">{STORY}</main>',
        f"<html><head><title>T</title><body>{STORY}</body>",
        f"<div><button>Menu{STORY}</div>",
        f'<iframe src="/x" />{STORY}',
        f"<script src='/x'/>{STORY}",
        f"<div>Accept our terms to go on.</div><div>{STORY}</div><div>Copyright 2025 by the publisher.</div>",
        f'<a title="1 > 0" href="/">Home</a>{STORY}',
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    text = rows.select("page_id", main_text("html", train_block_tree(spark)).alias("text")).collect()
    assert {r.page_id: r.text for r in text} == dict.fromkeys(range(len(pages)), STORY_TEXT)
    assert rows.limit(0).select(main_text("html", 1)).collect() == []


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<a b='x\">", "<!-- ", "<script>", "<button>", "<div>", "<", "</p>", "<p>x"])
def test_time_to_read_a_broken_page_grows_with_its_length(piece):
    def seconds(n: int) -> float:
        start = time.process_time()
        text_blocks(piece * n)
        return time.process_time() - start

    assert min(seconds(80_000) for _ in range(2)) < 40 * min(seconds(8000) for _ in range(3)) + 0.2


def test_preferences_share_the_longest_common_prefix(spark):
    # Chat turns made up for the test.
    start = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Why?")]
    sides = {"chosen": [*start, (3, "assistant", "Because.")], "rejected": [*start, (3, "assistant", None), (4, "user", "Hm")]}
    rows = [(1, side, *turn) for side, turns in sides.items() for turn in turns]
    rows += [rows[0], (2, "chosen", 0, "user", "alone"), (None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(found) == {1, 2}
    assert found[1].n_shared == 3
    assert found[1].prompt == "<|start|>user\nHi<|end|><|start|>assistant\nHello<|end|><|start|>user\nWhy?<|end|>"
    assert [tuple(s) for s in found[1].chosen] == [("<|start|>assistant\n", False), ("Because.<|end|>", True)]
    assert [tuple(s) for s in found[1].rejected] == [("<|start|>assistant\n", False), ("<|end|>", True), ("<|start|>user\n", False), ("Hm<|end|>", False)]
    assert found[2].prompt is None and len(found[2].chosen) == 2 and found[2].rejected == []


def test_sides_numbered_differently_share_their_common_turns(spark):
    # Chat turns made up for the test; the rejected side counts from 1 and has two texts under one number.
    rows = [("chosen", 0, "user", "Hi"), ("chosen", 1, "assistant", "Hello"), ("rejected", 1, "user", "Hi"), ("rejected", 2, "assistant", "A"), ("rejected", 2, "assistant", "B")]
    found = format_preferences(spark.createDataFrame([(1, *r) for r in rows], "pair_id long, side string, turn long, role string, text string"))
    (row,) = found.collect()
    assert (row.n_shared, row.prompt) == (1, "<|start|>user\nHi<|end|>")
    assert [s.text for s in row.rejected if s.trained] == ["A<|end|>", "B<|end|>"]
    assert format_preferences(found.sparkSession.createDataFrame([], "pair_id long, side string, turn long, role string, text string")).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "x", i, f"c{i}", 2, 3, 4) for i in range(20)], "doc_id long, lang string, epochs int, cut string, rest int, row int, _tokens int")
    mixed = mix_sources(docs, {"lang": F.col("lang")}, F.lit(5), {}, budget_share=0.5)
    assert mixed.columns == [*docs.columns, "epoch"] and mixed.count() == 10
    assert all((r.epochs, r.cut, r.rest, r.row, r._tokens) == (r.doc_id, f"c{r.doc_id}", 2, 3, 4) for r in mixed.collect())


@pytest.mark.parametrize("column", ["text", "lang"])
def test_scores_ignore_other_columns(spark, column):
    docs = frame(spark, ["one two three four", "x"])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    assert docs.select(model.score(column)).count() == 2
