"""Score texts by masked pseudo-likelihood.

Every word is hidden in turn and predicted from the two words on either side;
the sum of the log-probabilities scores the text.  The prediction has two
layers, and both see the words around.  A small network gives the probability
of each class: frequent words are classes of their own, all others share
classes by hash.  Within a class, every word of the corpus has its own weights,
one for each of a few states that the network puts the surroundings in.  These
weights are sums over all places where the word stands.  They are as many as
the corpus has words, so they stay in a table that is joined by word.

The network is trained on every word of the corpus: each task learns from
its own documents, starting alike, and the results are averaged by the words
they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartotek.llm.storage import stored
from kartotek.llm.words import hashed_words

CLASSES, FREQUENT, UNITS, STATES = 128, 96, 16, 4
WINDOW = (-2, -1, 1, 2)
BATCH = 4096  # words that a training step learns from at most, or that are scored at once
PART = 1 << 20  # words whose distinct ones are looked up together
UNSEEN = 0.5  # added to every word's count, so a word that the corpus lacks is not impossible
_STATES = [f"state_{j}" for j in range(STATES)]
_SUMS = pa.schema([("range", pa.int32()), ("words", pa.binary()), ("sums", pa.binary())])
_ASKED = pa.schema([("range", pa.int32()), ("part", pa.int64()), ("words", pa.binary())])


@dataclass
class Vocabulary:
    """The most frequent words, as ascending hashes, and their classes."""

    frequent: np.ndarray
    classes: np.ndarray

    def classes_of(self, words: np.ndarray) -> np.ndarray:
        found = (FREQUENT + words % np.uint64(CLASSES - FREQUENT)).astype(np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == words, self.classes[at], found)
        return found


def in_parts(docs: DataFrame) -> DataFrame:
    """Texts of ``docs(doc_id, text)`` as numbered words, in parts of about ``PART`` words; what this returns is returned as it is.

    A part has the ``ids`` of its documents, their ``lengths`` in words, its distinct words ``own`` as ascending hashes
    and, for every word in text order, its place in ``own``.
    """
    if "places" in docs.columns:
        return docs

    def numbered(k: int, held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, words, lengths = zip(*held, strict=True)
        own, places = np.unique(np.concatenate(words), return_inverse=True)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (
            pa.concat_arrays(ids), pa.array(np.concatenate(lengths)), pa.array(own.view(np.int64)))]
        part = (TaskContext.get().partitionId() << 32) + k
        return pa.RecordBatch.from_arrays([pa.array([part]), *lists, pa.array([_packed(places)])], ["part", "ids", "lengths", "own", "places"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, held, size = 0, [], 0
        for batch in batches:
            for first, words, edges in hashed_words(batch["text"]):
                held.append((batch["doc_id"].slice(first, len(edges) - 1), words, np.diff(edges)))
                size += len(words)
                if size >= PART:
                    yield numbered(k, held)
                    k, held, size = k + 1, [], 0
        if held:
            yield numbered(k, held)

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        number, "part long, ids array<long>, lengths array<long>, own array<long>, places binary"), "lm-scoring-parts")


def _packed(places: np.ndarray) -> bytes:
    """Small numbers, compressed: first all low bytes, then all higher ones, which are mostly alike."""
    return pa.compress(places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _places(packed: pa.BinaryScalar, size: int) -> np.ndarray:
    columns = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(columns.T).view("<i4").ravel()


def _words(table: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part its distinct words, their places in the texts and where each text begins and ends."""
    for own, places, lengths in zip(table["own"], table["places"], table["lengths"], strict=True):
        edges = np.append(0, np.cumsum(lengths.values.to_numpy()))
        yield own.values.to_numpy().view(np.uint64), _places(places, edges[-1]), edges


def _range_bits(parts: DataFrame) -> int:
    """Words are added up and looked up in ranges of their hashes, 2 to the power of this: twice the parts, twice the ranges."""
    return max(4, (parts.count() // 4).bit_length())


def _ranges(own: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Where each range of hashes lies in ascending hashes."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    edges = np.append(np.searchsorted(own, starts), len(own))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), slice(edges[k], edges[k + 1])


def count_words(docs: DataFrame) -> Vocabulary:
    """Count every word of all documents; the ``FREQUENT`` most frequent ones alone reach the Spark driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, places, _ in _words(batch):
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(np.bincount(places, minlength=len(own)))], ["word", "count"])

    counts = in_parts(docs).select("own", "places", "lengths").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()["word"].to_numpy().view(np.uint64)
    order = np.argsort(top)
    return Vocabulary(top[order], order)


class Network:
    """Predicts a word's class from the classes around it; class ``CLASSES`` is the edge of a text."""

    def __init__(self, weights: np.ndarray | None = None):
        shapes = [(len(WINDOW), CLASSES + 1, UNITS), (UNITS, CLASSES), (CLASSES,)]
        sizes = np.cumsum([int(np.prod(s)) for s in shapes])
        if weights is None:
            weights = np.random.default_rng(0).normal(0, 0.1, sizes[-1])
        self.weights = weights.astype(np.float32)
        self.near, self.out, self.bias = (w.reshape(s) for w, s in zip(np.split(self.weights, sizes[:-1]), shapes, strict=True))

    def hidden(self, around: np.ndarray) -> np.ndarray:
        """One column for each word."""
        return np.tanh(sum(near.take(c, 0) for near, c in zip(self.near, around, strict=True)).T)

    @staticmethod
    def states(hidden: np.ndarray) -> np.ndarray:
        """The share of each state in the surroundings; the shares add up to 1."""
        found = np.exp(4 * hidden[:STATES])
        return found / found.sum(0)

    def _logits(self, hidden: np.ndarray) -> np.ndarray:
        """The classes' logits, of which the largest is 0."""
        logits = self.out.T @ hidden
        logits += self.bias[:, None]
        logits -= logits.max(0)
        return logits

    def log_probabilities(self, hidden: np.ndarray, own: np.ndarray) -> np.ndarray:
        logits = self._logits(hidden)
        found = logits[own, np.arange(len(own))]
        return found - np.log(np.exp(logits, out=logits).sum(0))

    def learn(self, around: np.ndarray, own: np.ndarray, squares: np.ndarray) -> None:
        """One step down the gradient of the log loss."""
        h = self.hidden(around)
        error = self._logits(h)
        np.exp(error, out=error)
        error /= error.sum(0) * np.float32(len(own))
        error[own, np.arange(len(own))] -= np.float32(1 / len(own))
        back = (self.out @ error) * (1 - h**2)
        near = [np.stack([np.bincount(c, unit, CLASSES + 1) for unit in back], 1).ravel() for c in around]
        g = np.concatenate([*near, (h @ error.T).ravel(), error.sum(1)]).astype(np.float32)
        squares += g**2
        self.weights -= 0.1 * g / np.sqrt(squares)


def _windows(classes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The classes around each word; a window does not reach into the next text."""
    around = np.full((len(WINDOW), len(classes)), CLASSES)
    for row, shift in zip(around, WINDOW, strict=True):
        if shift < 0:
            row[-shift:] = classes[:shift]
        else:
            row[:-shift] = classes[shift:]
        for k in range(abs(shift)):  # the first or last words of each text have no such neighbour
            outer = edges[:-1] + k if shift < 0 else edges[1:] - 1 - k
            row[outer[(outer >= 0) & (outer < len(row))]] = CLASSES
    return around


@dataclass
class Within:
    """Sums of the word layer's table by class: the weights, and the number of words."""

    totals: np.ndarray
    distinct: np.ndarray

    def shares(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of each word within its class, by state; over the class's words and an unseen one it adds up to 1."""
        extra = UNSEEN * (self.totals + 1) / (self.totals + 1).sum(1)[:, None]
        found = (counts + extra[classes]) / (self.totals + extra * (self.distinct + 1)[:, None])[classes]
        found[classes < FREQUENT] = 1  # the only word of its class
        return found.astype(np.float32)


@dataclass
class Model:
    """The network for the class layer, and the word layer as a table ``(word, state_0, ...)``."""

    network: Network
    words: DataFrame
    within: Within

    @property
    def weights(self) -> np.ndarray:
        return self.network.weights


def train(docs: DataFrame, words: Vocabulary) -> Model:
    """Train both layers on all documents."""
    parts = in_parts(docs)
    network = train_classes(parts, words)
    table = stored(count_states(parts, words, network), "lm-scoring-words")
    sums = table.groupBy(F.expr(f"{FREQUENT} + pmod(word, {CLASSES - FREQUENT})").alias("class")).agg(
        F.count("*").alias("distinct"), *[F.sum(c).alias(c) for c in _STATES]).toArrow()
    totals, distinct = np.zeros((CLASSES, STATES)), np.zeros(CLASSES)
    at = sums["class"].to_numpy()
    distinct[at] = sums["distinct"].to_numpy()
    for j, c in enumerate(_STATES):
        totals[at, j] = sums[c].to_numpy()
    return Model(network, table, Within(totals, distinct))


def count_states(parts: DataFrame, words: Vocabulary, network: Network) -> DataFrame:
    """``(word, state_0, ...)``: how often each word that shares its class stands in each state of its surroundings."""
    bits = _range_bits(parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, places, edges in _words(batch):
                classes = words.classes_of(own)
                around, states = _windows(classes[places], edges), np.zeros((STATES, len(places)), np.float32)
                for a in range(0, len(places), BATCH):
                    states[:, a: a + BATCH] = network.states(network.hidden(around[:, a: a + BATCH]))
                rare = classes >= FREQUENT
                sums = np.stack([np.bincount(places, s, len(own))[rare] for s in states], 1).astype(np.float32)
                own = own[rare]
                rows = [(k, own[at].tobytes(), sums[at].tobytes()) for k, at in _ranges(own, bits)]
                yield pa.RecordBatch.from_pylist([dict(zip(("range", "words", "sums"), r, strict=True)) for r in rows], _SUMS)

    def add(found: pa.Table) -> pa.Table:
        own, at = np.unique(np.frombuffer(b"".join(found["words"].to_pylist()), np.uint64), return_inverse=True)
        sums = np.frombuffer(b"".join(found["sums"].to_pylist()), np.float32).reshape(-1, STATES)
        return pa.table([pa.array(own.view(np.int64)), *[pa.array(np.bincount(at, s).astype(np.float32)) for s in sums.T]], ["word", *_STATES])

    return parts.select("own", "places", "lengths").mapInArrow(count, "range int, words binary, sums binary").groupBy("range").applyInArrow(
        add, "word long, " + ", ".join(f"{c} float" for c in _STATES))


def train_classes(parts: DataFrame, words: Vocabulary) -> Network:
    """Train on all documents and average the tasks' networks; the average alone reaches the Spark driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = Network(), 0
        squares = np.full(len(network.weights), 1e-6, np.float32)
        for batch in batches:
            for own, places, edges in _words(batch):
                classes = words.classes_of(own)[places]
                around = _windows(classes, edges)
                for a in range(0, len(classes), BATCH):
                    network.learn(around[:, a: a + BATCH], classes[a: a + BATCH], squares)
                seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([seen]), pa.array([network.weights.astype(float)], pa.list_(pa.float64()))], ["seen", "weights"])

    learnt = stored(parts.select("own", "places", "lengths").mapInArrow(learn, "seen long, weights array<double>"), "lm-scoring")
    mean = learnt.select("seen", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(
        (F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).orderBy("at").toArrow()
    return Network(mean["weight"].to_numpy() if len(mean) else None)


def score(docs: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, per_word)`` for every row of ``docs(doc_id, text)``.

    ``log_likelihood`` is the sum over all words of the text, 0 for a null text or one without words, whose
    ``per_word`` is null.
    """
    network, within = model.network, model.within
    parts = in_parts(docs)
    bits = _range_bits(parts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in zip(batch["part"].to_pylist(), batch["own"], strict=True):
                own = own.values.to_numpy().view(np.uint64)
                yield pa.RecordBatch.from_pylist([{"range": k, "part": part, "words": own[at].tobytes()} for k, at in _ranges(own, bits)], _ASKED)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        """The class and the shares of all words asked for in one range."""
        order = np.argsort(known["word"].to_numpy())
        have = known["word"].to_numpy()[order]
        counts = np.stack([known[c].to_numpy()[order] for c in _STATES], 1)
        rows = []
        for k, part, own in zip(*(asked[c].to_pylist() for c in ("range", "part", "words")), strict=True):
            own = np.frombuffer(own, np.int64)
            at = np.searchsorted(have, own)
            same = at < len(have)
            same[same] = have[at[same]] == own[same]
            found = np.zeros((len(own), STATES), np.float32)
            found[same] = counts[at[same]]
            classes = words.classes_of(own.view(np.uint64))
            rows.append({"of": part, "at": k, "classes": classes.astype(np.uint8).tobytes(), "shares": within.shares(classes, found).tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("of", pa.int64()), ("at", pa.int32()), ("classes", pa.binary()), ("shares", pa.binary())]))

    def scored(part: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("at")
        shares = np.frombuffer(b"".join(known["shares"].to_pylist()), np.float32).reshape(-1, STATES)
        n = part["lengths"][0].values.to_numpy()
        places = _places(part["places"][0], n.sum())
        classes = np.frombuffer(b"".join(known["classes"].to_pylist()), np.uint8)[places]
        around, found = _windows(classes, np.append(0, np.cumsum(n))), np.zeros(len(places))
        for a in range(0, len(places), BATCH):
            some = slice(a, a + BATCH)
            hidden = network.hidden(around[:, some])
            share = (network.states(hidden) * shares.take(places[some], 0).T).sum(0)
            found[some] = network.log_probabilities(hidden, classes[some]) + np.log(share)
        total = np.bincount(np.repeat(np.arange(len(n)), n), found, len(n)).astype(float)  # of no words: integers
        mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
        return pa.table([part["ids"][0].values, pa.array(n), pa.array(total), mean], ["doc_id", "n_words", "log_likelihood", "per_word"])

    table = model.words.withColumn("range", F.shiftrightunsigned("word", 64 - bits).cast("int"))
    known = parts.select("part", "own").mapInArrow(ask, "range int, part long, words binary").groupBy("range").cogroup(
        table.groupBy("range")).applyInArrow(answer, "of long, at int, classes binary, shares binary")
    return parts.select("part", "ids", "lengths", "places").groupBy("part").cogroup(known.groupBy("of")).applyInArrow(
        scored, "doc_id long, n_words long, log_likelihood double, per_word double")
