"""Language-model scoring by context-tree weighting over bytes.

A text is read as its words in lower case, joined by single spaces and closed by
an end mark. Each byte is eight binary decisions. For every context of 0 to
``DEPTH`` preceding bytes and every decision, the tree holds a
Krichevsky-Trofimov estimate from the counts of the training texts; the weights
that mix the estimates of all depths are the posterior odds of context-tree
weighting. The model gives the log probability of a text, and so its code
length per byte. A word-frequency score is computed beside it as a baseline.

The whole tree counts, however rare a context is. Grams (context and next byte)
that agree in the last ``SHARED`` + 1 context bytes form a subtree that one task
evaluates alone; only the nodes of shorter contexts, whose number doesn't grow
with the corpus, are joined in the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfare.llm.tables import stored
from tripfare.llm.words import TextBlock, Words, block_words, text_blocks

#: Context bytes; a gram (context and next byte) fits into one 64-bit integer.
DEPTH = 5
#: Longest contexts whose nodes the driver holds.
SHARED = 2
#: Most frequent grams and words whose values are sent to every task; those of
#: rarer ones are joined to the texts that hold them.
COMMON_GRAMS, COMMON_WORDS = 1 << 21, 1 << 20
#: Grams that a task evaluates at once, or more if they share a subtree.
GROUP_GRAMS = 1 << 17

_U = np.uint64
_END = 10
_END_WORD = np.uint64(1)
_GRAM, _WORD = 0, 1
#: The bits of a gram that name its subtree.
_SUBTREE = (1 << (8 * SHARED + 16)) - 256


def byte_grams(block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every predicted byte of a block with its context, and the offsets of each text's.

    The lowest byte is the predicted one, then the context from the most recent
    byte back. Before the start of a text all context bytes are end marks.
    """
    texts = len(block.offsets) - 1
    lengths = words.ends - words.starts
    text_of_word = np.repeat(np.arange(texts), np.diff(words.offsets))
    empty = np.cumsum(np.diff(words.offsets) == 0)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    shift = starts[:-1] + empty[text_of_word] + DEPTH * (text_of_word + 1)
    stream = np.full(int(starts[-1] + empty[-1] + DEPTH * texts), _END, np.uint8)
    inside = np.repeat(shift - words.starts, lengths)
    source = np.arange(len(inside)) + np.repeat(words.starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    letters = block.data[source]
    stream[source + inside] = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
    closes = np.zeros(len(lengths), bool)
    closes[words.offsets[1:][np.diff(words.offsets) > 0] - 1] = True
    stream[(shift + lengths)[~closes]] = 32

    ends = starts[words.offsets[1:]] + empty + DEPTH * np.arange(1, texts + 1)
    predicted = np.ones(len(stream), bool)
    first = np.concatenate([[0], ends[:-1]])
    predicted[(first[:, None] + np.arange(DEPTH)).ravel()] = False
    at = np.flatnonzero(predicted)
    grams = stream[at].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        grams |= stream[at - back].astype(np.uint64) << _U(8 * back)
    return grams, np.concatenate([[0], ends - DEPTH * np.arange(1, texts + 1)])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, training) batches to (kind, key, n, uses), summed over stretches of a task to keep the output small."""
    held = {(_GRAM, True): [], (_GRAM, False): [], (_WORD, True): []}

    def flush() -> Iterator[pa.RecordBatch]:
        for kind, training in held:
            if held[kind, training]:
                keys, uses = (np.concatenate(x) for x in zip(*held[kind, training]))
                held[kind, training] = []
                keys, place = np.unique(keys, return_inverse=True)
                uses = np.bincount(place, weights=uses).astype(np.int64)
                for i in range(0, len(keys), 1 << 18):
                    part = slice(i, i + (1 << 18))
                    columns = np.full(len(keys[part]), kind, np.int32), keys[part].view(np.int64), uses[part] * training, uses[part]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "n", "uses"])

    for batch in batches:
        for training in (True, False):
            for block in text_blocks(batch.column(0).filter(pc.equal(batch.column(1), training))):
                words = block_words(block)
                held[_GRAM, training].append(np.unique(byte_grams(block, words)[0], return_counts=True))
                if training:
                    ends = np.full(len(block.offsets) - 1, _END_WORD)
                    held[_WORD, True].append(np.unique(np.concatenate([words.hashes, ends]), return_counts=True))
                if sum(len(keys) for parts in held.values() for keys, _ in parts) > 3_000_000:
                    yield from flush()
    yield from flush()


def count_texts(docs: DataFrame, training: Column) -> tuple[DataFrame, DataFrame]:
    """(key, n, uses) of all grams and of the training words of ``docs`` (text, ...).

    ``n`` counts the rows for which ``training`` holds, ``uses`` all rows.
    """
    source = docs.select(F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = source.mapInArrow(_counts, "kind int, key long, n long, uses long")
    counts = stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "language-counts")
    grams, words = (counts.where(F.col("kind") == kind).select("key", "n", "uses") for kind in (_GRAM, _WORD))
    return grams, words


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 6, carried back to x; for x >= 0.5."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _by_context(grams: np.ndarray) -> np.ndarray:
    """Grams with the most recent context byte highest, so that grams of one subtree are neighbours in order."""
    return (grams.byteswap() << _U(8) >> _U(16)) | (grams & _U(255))


def _shorter(keys: np.ndarray, by: int = 1) -> np.ndarray:
    """Keys (context, then one byte) without the ``by`` oldest context bytes."""
    return (keys >> _U(8 * by + 8) << _U(8)) | (keys & _U(255))


class _Level:
    """The nodes of one context length: a node per context and leading bits of the next byte.

    ``keys`` are ascending contexts with their next byte, ``n`` their training
    counts. ``nodes`` names each node by its context and its bits after a 1.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.keys, self.counts = keys, n
        bit = np.arange(8, dtype=np.uint64)[:, None]
        starts = np.ones((8, len(keys)), bool)
        starts[:, 1:] = keys[1:] >> (_U(8) - bit) != keys[:-1] >> (_U(8) - bit)
        self.at = (np.cumsum(starts.ravel()) - 1).reshape(starts.shape)
        self.bits = (keys >> (_U(7) - bit)) & _U(1) == 1
        self.bit, self.row = np.nonzero(starts)
        first, place = keys[self.row], self.bit.astype(np.uint64)
        self.nodes = (first >> _U(8) << _U(8)) | (_U(1) << place) | ((first & _U(255)) >> (_U(8) - place))
        begin = np.flatnonzero(starts)
        self.n = np.add.reduceat(np.tile(n, 8), begin).astype(float)
        ones = np.add.reduceat((self.bits * n).ravel(), begin).astype(float)
        self.one = (ones + 0.5) / (self.n + 1)
        own = _log_gamma(self.n - ones + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(self.n + 1) - math.log(math.pi)
        self.own = np.where(self.n > 0, own, 0.0)
        self.weighted, self.stop = self.own, np.ones(len(self.own))

    def mix(self, deeper: np.ndarray) -> None:
        """Weigh the nodes' own estimates against those of their longer contexts."""
        self.weighted = np.where(self.n > 0, np.logaddexp(self.own, deeper) - math.log(2), 0.0)
        self.stop = 1 / (1 + np.exp(np.minimum(deeper - self.own, 700.0)))


def _levels(keys: np.ndarray, n: np.ndarray, depth: int, top: int, deeper: tuple[np.ndarray, np.ndarray] | None = None) -> list[tuple[_Level, np.ndarray]]:
    """Levels from contexts of ``depth`` bytes to ``top``, each with the next level's node above every node.

    ``deeper`` has the nodes of the first level in ascending order and the summed weights of their longer contexts.
    """
    level, levels = _Level(keys, n), []
    if deeper is not None:
        level.mix(deeper[1][np.searchsorted(deeper[0], level.nodes)])
    for _ in range(depth, top, -1):
        keys, row = np.unique(_shorter(level.keys), return_inverse=True)
        upper = _Level(keys, np.bincount(row, weights=level.counts, minlength=len(keys)))
        above = upper.at[level.bit, row[level.row]]
        upper.mix(np.bincount(above, weights=level.weighted, minlength=len(upper.nodes)))
        levels.append((level, above))
        level = upper
    return [*levels, (level, np.zeros(len(level.nodes), np.int64))]


def _predict(levels: list[tuple[_Level, np.ndarray]], mixed: np.ndarray, left: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Carry predictions from short contexts to long ones.

    For the nodes above the last level and then for those of the first:
    ``mixed`` is the probability of a 1 that contexts so far add up to, ``left``
    the weight that longer ones share, ``best`` the prediction if there are none.
    """
    for level, above in reversed(levels):
        mixed, left, best = mixed[above], left[above], best[above]
        best = np.where(level.n > 0, mixed + left * level.one, best)
        mixed, left = mixed + left * level.stop * level.one, left * (1 - level.stop)
    return mixed, left, best


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(key, n, uses) batches, with the grams of a subtree in a row, as arrays that hold whole subtrees."""
    held, size, enough = [], 0, GROUP_GRAMS
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        size += batch.num_rows
        if size >= enough:
            columns = [np.concatenate(c) for c in zip(*held)]
            subtree = columns[0] & _SUBTREE
            last = int(np.flatnonzero(subtree != subtree[-1])[-1]) + 1 if (subtree != subtree[-1]).any() else 0
            if last:
                yield tuple(c[:last] for c in columns)
            held, size = [[c[last:] for c in columns]], size - last
            enough = max(GROUP_GRAMS, 2 * size)
    if size:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _subtree_levels(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, list[tuple[_Level, np.ndarray]]]:
    """The order by context of distinct grams, and their levels below the shared ones."""
    keys = _by_context(grams.view(np.uint64))
    order = np.argsort(keys)
    return order, _levels(keys[order], n[order], DEPTH, SHARED + 1)


def _subtree_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n, uses) to (node, weighted): what subtrees add to the longest shared contexts."""
    for grams, n, _ in _subtrees(batches):
        top = _subtree_levels(grams, n)[1][-1][0]
        nodes, place = np.unique(_shorter(top.nodes), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(np.bincount(place, weights=top.weighted))], ["node", "weighted"])


def gram_scores(grams: DataFrame) -> DataFrame:
    """(key, uses, log10) of distinct ``grams`` (key, n, uses): log10 probability of the byte in its context.

    The tree is that of the training counts ``n``. Grams with n = 0 are not part
    of it and get their probability from the contexts that are.
    """
    subtree = F.col("key").bitwiseAND(F.lit(_SUBTREE))
    grouped = grams.select("key", "n", "uses").repartition(subtree).sortWithinPartitions(subtree)
    weights = grouped.mapInArrow(_subtree_weights, "node long, weighted double").groupBy("node").agg(F.sum("weighted").alias("weighted")).toArrow().sort_by("node")
    short = grams.groupBy(F.col("key").bitwiseAND(F.lit((1 << (8 * SHARED + 8)) - 1)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    keys = _shorter(_by_context(short.column("key").to_numpy().view(np.uint64)), DEPTH - SHARED)
    order = np.argsort(keys)
    deeper = weights.column("node").to_numpy().view(np.uint64), weights.column("weighted").to_numpy()
    levels = _levels(keys[order], short.column("n").to_numpy()[order], SHARED, 0, deeper)
    known = _predict(levels, np.zeros(1), np.ones(1), np.full(1, 0.5))
    order = np.argsort(levels[0][0].nodes)
    shared = grams.sparkSession.sparkContext.broadcast((levels[0][0].nodes[order], *(x[order] for x in known)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, *known = shared.value
        for grams, n, uses in _subtrees(batches):
            order, levels = _subtree_levels(grams, n)
            top, bottom = levels[-1][0], levels[0][0]
            levels[-1] = top, np.searchsorted(nodes, _shorter(top.nodes))
            one = _predict(levels, *known)[2][bottom.at]
            log10 = np.log10(np.where(bottom.bits, one, 1 - one)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(grams[order]), pa.array(uses[order]), pa.array(log10.astype(np.float32))], ["key", "uses", "log10"])

    return grouped.mapInArrow(run, "key long, uses long, log10 float")


def _least_count(counts: DataFrame, column: str, most: int) -> int:
    """A count that at most ``most`` rows of ``counts`` reach; the least one, up to a few percent."""
    sizes = counts.groupBy(F.floor(F.log2(column) * 16).alias("size")).agg(F.min(column), F.max(column), F.count("*")).collect()
    above, least = 0, max((high for _, _, high, _ in sizes), default=0) + 1
    for _, low, _, rows in sorted(sizes, reverse=True):
        above += rows
        if above > most:
            break
        least = low
    return least


def _common(table: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """The keys of ``table`` in ascending order and their values."""
    table = table.select("key", value).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column(value).to_numpy()[order]


def _look_up(keys: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are in ``common``, and the places of those."""
    place = np.minimum(np.searchsorted(common, keys), max(len(common) - 1, 0))
    found = common[place] == keys if len(common) else np.zeros(len(keys), bool)
    return found, place[found]


def _lists(keys: np.ndarray, chosen: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The chosen keys of each text."""
    ends = np.concatenate([[0], np.cumsum(chosen)])[offsets]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[chosen].view(np.int64)))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score ``docs`` (doc_id, text, ...) with a model of the rows for which ``training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (log10 probability by add-one word
    frequencies), score (log10 probability by the context tree) and
    bits_per_byte. Null and empty texts consist of the end alone. Without
    training rows every byte costs eight bits.
    """
    gram_counts, word_counts = count_texts(docs, training)
    train_tokens, distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = stored(gram_scores(gram_counts), "gram-scores")
    least_gram, least_word = _least_count(grams, "uses", COMMON_GRAMS), _least_count(word_counts, "n", COMMON_WORDS)
    common = _common(grams.where(F.col("uses") >= least_gram), "log10"), _common(word_counts.where(F.col("n") >= least_word), "n")
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common_grams, common_log10), (common_words, word_n) = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                words = block_words(block)
                grams, offsets = byte_grams(block, words)
                known, place = _look_up(grams, common_grams)
                log10 = np.zeros(len(grams))
                log10[known] = common_log10[place]

                texts = len(offsets) - 1
                hashes = np.insert(words.hashes, words.offsets[1:], _END_WORD)
                starts = words.offsets + np.arange(texts + 1)
                found, place = _look_up(hashes, common_words)
                gains = np.zeros(len(hashes))
                gains[found] = np.log10(word_n[place] + 1.0)
                row, ids = (batch.column(i).slice(block.first, texts) for i in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [row, ids, pa.array(np.diff(starts)), pa.array(np.add.reduceat(found.astype(np.int64), starts[:-1])), pa.array(np.add.reduceat(gains, starts[:-1])),
                     pa.array(np.add.reduceat(log10, offsets[:-1])), pa.array(np.diff(offsets)), _lists(hashes, ~found, starts), _lists(grams, ~known, offsets)],
                    ["row", "doc_id", "n_tokens", "common", "gain", "common_score", "n_bytes", "rare_words", "rare_grams"],
                )  # fmt: keep

    schema = "row long, doc_id long, n_tokens long, common long, gain double, common_score double, n_bytes long, rare_words array<long>, rare_grams array<long>"
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scores = stored(source.mapInArrow(run, schema), "language-scores")
    rare_words = scores.select("row", F.explode("rare_words").alias("key")).join(word_counts.where(F.col("n") < least_word), "key")
    rare_grams = scores.select("row", F.explode("rare_grams").alias("key")).join(grams.where(F.col("uses") < least_gram), "key")
    rare = rare_words.select("row", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("gain"), F.lit(0.0).alias("log10"))
    rare = rare.unionAll(rare_grams.select("row", F.lit(0), F.lit(0.0), F.col("log10").cast("double")))
    rare = rare.groupBy("row").agg(F.sum("known").alias("rare_known"), F.sum("gain").alias("rare_gain"), F.sum("log10").alias("rare_score"))
    token_cost = math.log10(train_tokens + distinct + 1)
    score = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    return scores.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("rare_gain", F.lit(0.0)) - F.col("n_tokens") * token_cost).alias("base_score"),
        score.alias("score"),
        (-score / F.col("n_bytes") / math.log10(2)).alias("bits_per_byte"),
    )
