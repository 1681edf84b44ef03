"""Score texts for toxicity with a factorization machine over hashed terms.

Besides a weight for every term the model learns a short vector, and the
product of two terms' vectors counts when both occur.  It thereby tells an
insult next to the mention of a group from either alone, which a sum of
weights cannot.  The model sees the text and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartotek.llm.tokens import ragged
from kartotek.llm.words import hashed_words

TRAIN_ROWS = 20_000  # labelled rows that the model is fitted on, drawn by a hash of their ids
FOLDS = 5  # the rows of fold 0 are never learnt from
FACTORS = 4
STEPS, BATCH = 300, 1024
SOUGHT = 1 << 18  # terms that are looked up at a time
DECAY, VECTOR_DECAY = 1e-4, 1e-3
MIN_CHI2 = 15.0  # terms less associated with the labels than this learn carefully
SURE, CAREFUL = 1e-8, 0.1  # the squared gradient that a term starts with; the larger, the more texts it takes to learn


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS


@dataclass
class Machine:
    """A fitted model: sorted term hashes, their weights and vectors, and the constant."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    constant: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; a null text is an empty one."""
        out = []
        for _, words, edges in hashed_words(column, terms=True):
            at = np.searchsorted(self.terms, words)
            hit = at < len(self.terms)
            hit[hit] = self.terms[at[hit]] == words[hit]
            rows = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[hit]
            distinct = np.unique(rows * len(self.terms) + at[hit])
            out.append(self._predict(*np.divmod(distinct, max(1, len(self.terms))), len(edges) - 1))
        return np.concatenate(out) if out else np.zeros(0)

    def _predict(self, rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        sums = np.stack([np.bincount(rows, v[at], n) for v in self.vectors.T])
        squares = np.bincount(rows, (self.vectors[at] ** 2).sum(1), n)
        logit = self.constant + np.bincount(rows, self.weights[at], n) + ((sums**2).sum(0) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit(values: np.ndarray, edges: np.ndarray, labels: np.ndarray, seed: int = 0) -> Machine:
    """Fit the model to the distinct terms of each text by gradient steps over some texts at a time.

    Text ``i`` has the terms from place ``edges[i, 0]`` to ``edges[i, 1]`` of ``values``.  Every term counts.
    Those that do not tell the labels apart by themselves learn in proportion to the
    texts that show it, so that rare ones are not learnt by heart.  Without texts, or with one label only,
    every text gets the share of toxic ones.
    """
    n, toxic = len(labels), int(labels.sum())
    terms = np.unique(values) if 0 < toxic < n else np.zeros(0, np.uint64)
    share = np.clip(toxic / (n + 1), 1e-6, 1 - 1e-6)
    rng = np.random.default_rng(seed)
    model = Machine(terms, np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS)), np.log(share / (1 - share)))
    if not len(terms):
        return model
    places = np.concatenate([np.searchsorted(terms, part).astype(np.int32) for part in np.array_split(values, len(values) // SOUGHT + 1)])
    begin, size = edges[:, 0], edges[:, 1] - edges[:, 0]
    marked = labels > 0
    count, both = np.bincount(places), np.bincount(places[ragged(begin[marked], size[marked])], minlength=len(terms))
    spread = count * (n - count) * float(toxic * (n - toxic))
    telling = (spread > 0) & ((both * n - count * float(toxic)) ** 2 * n >= MIN_CHI2 * spread)
    weight_sum, constant_sum = np.where(telling, SURE, CAREFUL), SURE
    vector_sum = np.repeat(weight_sum[:, None], FACTORS, axis=1)
    order = np.zeros(0, int)
    for _ in range(STEPS):
        if not len(order):
            order = rng.permutation(n)
        some, order = order[:BATCH], order[BATCH:]
        rows = np.repeat(np.arange(len(some)), size[some])
        used, at = np.unique(places[ragged(begin[some], size[some])], return_inverse=True)
        weights, vectors = model.weights[used], model.vectors[used]
        sums = np.stack([np.bincount(rows, v[at], len(some)) for v in vectors.T], 1)
        squares = np.bincount(rows, (vectors**2).sum(1)[at], len(some))
        logit = model.constant + np.bincount(rows, weights[at], len(some)) + ((sums**2).sum(1) - squares) / 2
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[some]) / len(some)
        times = np.bincount(at) / len(some)
        own = np.bincount(at, error[rows])
        g = own + DECAY * weights * times
        gv = np.stack([np.bincount(at, (error * s)[rows]) for s in sums.T], 1) - own[:, None] * vectors + VECTOR_DECAY * vectors * times[:, None]
        weight_sum[used] += g**2
        vector_sum[used] += gv**2
        constant_sum += error.sum() ** 2
        model.weights[used] -= 0.3 * g / np.sqrt(weight_sum[used])
        model.vectors[used] -= 0.05 * gv / np.sqrt(vector_sum[used])
        model.constant -= 0.1 * error.sum() / np.sqrt(constant_sum)
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Machine:
    """Fit on at most ``rows`` labelled documents outside fold 0.

    ``labels`` has ``doc_id`` and ``toxic``.  A document with several labels is toxic if one says so; rows
    without an id or a label are left out.  The distinct terms of these documents reach the Spark driver.
    """
    sample = labels.where((fold(F.col("doc_id")) != 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.unique(words[a:b]).view(np.int64) for _, words, edges in hashed_words(batch["text"], terms=True)
                     for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), batch["toxic"]], ["terms", "toxic"])

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int"))
    table = texts.mapInArrow(distinct_terms, "terms array<long>, toxic int").toArrow().combine_chunks()
    if not len(table):
        return fit(np.zeros(0, np.uint64), np.zeros((0, 2), np.int64), np.zeros(0))
    lists, toxic = table["terms"].chunk(0), table["toxic"].to_numpy().astype(float)
    values, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy().astype(np.int64)
    # Rows arrive in any order; a fixed one makes reruns agree to the last digit.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[offsets]
    order = np.lexsort((toxic, np.diff(sums)))
    model = fit(values, np.stack([offsets[:-1], offsets[1:]], 1)[order], toxic[order])
    # The Spark driver lives on; the texts' terms need not stay in its memory.
    del table, lists, values
    pa.default_memory_pool().release_unused()
    return model


def score(docs: DataFrame, model: Machine, name: str = "toxicity") -> DataFrame:
    """The rows of ``docs`` with a further column ``name`` between 0 and 1, which replaces one of the same name.

    A null text scores like an empty one: as a text does of which nothing is known.
    """
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.scores(batch["text"]))], [*batch.schema.names, name])

    return docs.mapInArrow(scored, schema)
