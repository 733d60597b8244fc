"""Main text of web pages: flat text blocks classified by a decision tree.

A page is cut into text blocks at block-level tags. A block is described by its
word count and link density, those of its neighbours, whether it is a heading, a
paragraph or loose text, and the kind of section that holds it. A decision tree,
trained on the small labelled table below, tells main text from menus, notices,
adverts and the like. Most labelled pages have neutral markup, so that the tree
relies on the blocks themselves and on sections only where blocks look alike.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Pages made up for training. Blocks whose text starts with "+" are main text.
LABELLED_PAGES = (
    # neutral markup: links, loose notices and an article that no tag or name marks
    '<div><a href="/">Home</a> <a href="/n">News</a> <a href="/w">Weather</a></div><div>Accept our terms and the use of cookies to go on reading this page.</div>'
    "<div><h1>+Rain expected</h1><p>+Heavy rain is expected in the north of the country from tomorrow on.<p>+Take care.</div><div>Copyright 2024 by the publisher. All rights reserved.</div>",
    '<ul><li><a href="/a">World</a><li><a href="/b">Sport</a></ul><div>Two pairs of shoes for the price of one, in all shops near you, today and tomorrow only.</div>'
    '<div><h2>+Bread</h2><p>+Mix flour and water, then let the dough rest for <a href="/h">one hour</a>.</p><ul><li>+Flour</li><li>+Water</li><li>+A little salt</li></ul><p>+Enjoy.</p></div><div>Imprint</div>',
    "<div>Free delivery this week</div><div>+The museum opens at nine in the morning and closes at five in the afternoon every day except Monday. Entry is free for all visitors on the first Sunday of every month, "
    "and guided tours in several languages start at the main entrance at ten, at noon and again at three.</div><div>Made with care in a small town by the sea</div><p><a href='/1'>Tickets</a> <a href='/2'>Contact</a></p>",
    '<div>We changed our privacy rules. Read what is new before you go on.</div><h1>+Opening hours</h1><p>+Yes.</p><p>+The library is open from Monday to Friday and closed on public holidays.</p><p><a href="/r">Ten other things to read on this quiet evening</a></p>'
    '<p><a href="/s">What the neighbours said about the new bridge</a></p><div>Terms of use apply to every visit of these pages</div>',
    "<div>Cheap flights</div><h1>+No.</h1><p>+Go.</p><div>Print</div>",
    # sections that hold paragraphs like those of an article
    '<nav><a href="/">Daily</a></nav><article><h1>+A walk</h1><p>+We set out early and reached the lake before noon.</p><p>+It was cold.</p></article>'
    "<aside><h3>Most read</h3><p>Stories of this week, chosen by our editors for you.</p><p>The quiet street that everyone wants to live in.</p></aside><footer><h4>About</h4><p>This paper has been printed here since the old days.</p><p>Write to us.</p></footer>",
    '<main><h1>+Soup</h1><p>+Cut the onions and fry them slowly in butter.</p></main><div class="comments"><h3>Readers</h3><p>I tried this recipe with my children last week and we liked it a lot.</p><p>Me too.</p><p>Mine came out far too salty, sadly.</p></div>'
    "<form><p>Leave your name and tell us what you think of it.</p><p>Your name</p></form>",
    "<article>+Short loose text.</article><article>+Another note of the day, without a paragraph.</article><footer>Contact</footer>",
    "<main>+Done.<h2>+Next steps</h2>+Call us again tomorrow.</main><aside><p>You may also like these quiet places near the sea.</p></aside>",
)

#: Elements whose content is no text of the page.
_HIDDEN = frozenset("script style title noscript template svg textarea iframe object canvas button select".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = frozenset("p li dd dt blockquote pre figcaption caption td th".split())
_BLOCK = _HEADINGS | _PARAGRAPHS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form head header hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_HOLDERS = frozenset("article aside details dialog div figure footer form header main menu nav section table ul ol".split())
_SIDE = frozenset("aside dialog footer form menu nav".split())
#: Names that pages give to side sections: one of these words, alone or with words for a part of the layout.
_SIDE_NAME = re.compile(
    r"(?:ads?|advert|advertisement|comments?|cookies?|footer|menu|navigation|newsletter|related|sidebar|sponsored)"
    r"(?:[-_](?:area|banner|bar|box|container|content|form|list|notice|section|wrapper))*",
    re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
_STOP = re.compile(r"""=\s*["']|>""")
_CONTROL_END = re.compile(rf"</(?:button|select)\b|<(?:{'|'.join(sorted(_BLOCK))})\b", re.IGNORECASE)


class Block(NamedTuple):
    """One text block; ``kind`` is 2 for a heading, 1 for a paragraph, 0 for loose text; ``place`` is 1 inside article or main, -1 inside a side section, else 0."""

    text: str
    words: int
    link_density: float
    kind: int
    place: int


class _Page:
    """A page read from left to right; nothing is read again after a tag or an element that never ends."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.lower = html.lower() if len(html.lower()) == len(html) else re.sub("[A-Z]", lambda m: m[0].lower(), html)
        self.last_quote = {q: html.rfind(q) for q in "\"'"}
        self.endless: set[str] = set()

    def find(self, text: str, position: int) -> int:
        """Where ``text`` starts next, or -1; what is missing once is not looked for again."""
        if text in self.endless:
            return -1
        found = self.lower.find(text, position)
        if found < 0:
            self.endless.add(text)
        return found

    def tag_end(self, position: int) -> int:
        """The position after the tag; values in quotes may hold ">"."""
        while stop := _STOP.search(self.html, position):
            position = stop.end()
            quote = stop[0][-1]
            if quote == ">":
                return position
            if self.last_quote[quote] >= position:
                position = self.html.index(quote, position) + 1
        return len(self.html)

    def hidden_end(self, name: str, position: int) -> int:
        """Where the content of a hidden element ends; one without an end tag has none."""
        if name in ("button", "select"):  # these also end where a block starts
            end = None if "control" in self.endless else _CONTROL_END.search(self.html, position)
            if not end:
                self.endless.add("control")
            return end.start() if end else position
        found = self.find(f"</{name}", position)
        return position if found < 0 else found

    def tags(self):
        """(text before, name, whether it closes, attributes) for each tag, and last the text after all tags."""
        position = 0
        while (start := self.html.find("<", position)) >= 0:
            tag = _NAME.match(self.html, start)
            if not tag and self.html[start + 1 : start + 2] not in ("!", "?", "/"):
                yield self.html[position : start + 1], "", False, ""
                position = start + 1
                continue
            text = self.html[position:start]
            if self.html.startswith("<!--", start):
                end = self.find("-->", start)
                yield text, "", False, ""
                position = end + 3 if end >= 0 else self.tag_end(start)
                continue
            position = self.tag_end(start)
            name, closes = (tag[2].lower(), bool(tag[1])) if tag else ("", False)
            attributes = self.html[tag.end() : position] if tag else ""
            yield text, name, closes, attributes
            if name in _HIDDEN and not closes and not attributes.endswith("/>"):
                position = self.hidden_end(name, position)
        yield self.html[position:], "", False, ""


def _place(name: str, attributes: str, outer: int) -> int:
    if name in ("article", "main"):
        return outer if outer < 0 else 1
    names = (word for found in _NAMES.findall(attributes) for word in "".join(found).split())
    if outer < 0 or name in _SIDE or any(map(_SIDE_NAME.fullmatch, names)):
        return -1
    return -1 if name == "header" and not outer else outer


def text_blocks(html: str | None) -> list[Block]:
    """The non-empty text blocks of a page in order, with character references decoded and white space folded."""
    blocks, pieces, linked, kind, in_link = [], [], 0, 0, False
    open_holders = [("", 0)]
    n_open: Counter[str] = Counter()

    def end_block() -> None:
        nonlocal linked
        words = "".join(pieces).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked / len(words), 1.0), kind, open_holders[-1][1]))
        pieces.clear()
        linked = 0

    for text, name, closes, attributes in _Page(html or "").tags():
        if text:
            pieces.append(unescape(text))
            linked += len(pieces[-1].split()) if in_link else 0
        if name == "a":
            in_link = not closes
        elif name in ("br", "img"):
            pieces.append(" ")
        elif name in _BLOCK:
            end_block()
            in_link = False
            kind = 0 if closes else 2 if name in _HEADINGS else int(name in _PARAGRAPHS)
            if name in _HOLDERS and not closes:
                open_holders.append((name, _place(name, attributes, open_holders[-1][1])))
                n_open[name] += 1
            elif name in _HOLDERS and n_open[name]:
                while (holder := open_holders.pop()[0]) != name:
                    n_open[holder] -= 1
                n_open[name] -= 1
    end_block()
    return blocks


def block_features(blocks: list[Block]) -> list[list[float]]:
    """Word count and link density of each block, the one before and the one after, its kind and its place."""
    none = Block("", 0, 0.0, 0, 0)
    around = [none, *blocks, none]
    rows = []
    for before, block, after in zip(around, blocks, around[2:]):
        rows.append([float(x) for b in (block, before, after) for x in (b.words, b.link_density)] + [float(block.kind), float(block.place)])
    return rows


def train_block_tree(spark: SparkSession, labelled_pages: tuple[str, ...] = LABELLED_PAGES) -> tuple:
    """A decision tree on block features as nested (feature, threshold, below, above) tuples with 0 or 1 at the leaves."""
    rows = []
    for page in labelled_pages:
        blocks = text_blocks(page)
        clean = [b._replace(text=b.text.lstrip("+")) for b in blocks]
        rows += [(Vectors.dense(x), float(b.text.startswith("+"))) for b, x in zip(blocks, block_features(clean))]
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(spark.createDataFrame(rows, ["features", "label"]).coalesce(1))

    def rules(node) -> tuple | int:
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        return node.split().featureIndex(), node.split().threshold(), rules(node.leftChild()), rules(node.rightChild())

    return rules(model._call_java("rootNode"))


def is_main_text(tree: tuple | int, features: list[float]) -> bool:
    while not isinstance(tree, int):
        feature, threshold, below, above = tree
        tree = below if features[feature] <= threshold else above
    return tree == 1


def main_text(html: str | Column, tree: tuple) -> Column:
    """The main-text blocks of a page in order, joined by line feeds; "" for null, empty and text-free pages."""

    def run(pages: pa.Array) -> pa.Array:
        texts = []
        for page in pages:
            blocks = text_blocks(page.as_py())
            texts.append("\n".join(b.text for b, x in zip(blocks, block_features(blocks)) if is_main_text(tree, x)))
        return pa.array(texts, pa.string())

    run.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(F.col(html) if isinstance(html, str) else html)
