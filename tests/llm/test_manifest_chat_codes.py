"""Manifests, chat windows and vector codes on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kartotek.llm import chat_windows, manifest, vector_codes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the leaves, and for each leaf the digests to its left and right, level by level."""
    ways, nodes, of = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i: i + 8] for i in range(0, len(nodes), 8)]
        for i, way in enumerate(ways):
            run, k = runs[of[i] // 8], of[i] % 8
            way.append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, of = [_sha("".join(run)) for run in runs], [i // 8 for i in of]
    return nodes[0], ways


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    sizes = {None: 1, "a": 75, "b": 8, "Å": 9, **{f"g{i}": 1 for i in range(8)}}
    rows = [(i, name, "x") for name, n in sizes.items() for i in range(n)]
    rows += [(None, "b", "x"), (3, "b", "x"), (3, "b", "x")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "id long, part string, root string").withColumn("leaf", manifest.row_digest(F.col("id"), F.col("part")))
    got = manifest.prove(docs, "part", "id", "leaf", levels).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()

    def leaf(row: tuple) -> str:
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]))

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _tree(groups[n]) for n in names}
    root, above = _tree([trees[n][0] for n in names])
    want = sorted((one, trees[n][0], root, [*way, *up]) for n, up in zip(names, above, strict=True) for one, way in zip(groups[n], trees[n][1], strict=True))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in got) == want
    assert all(r.again == root for r in got) and got[0].asDict().keys() == {"id", "part", "leaf", "subroot", "root", "path", "again"}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.range(20).withColumn("leaf", manifest.row_digest(F.col("id")))
    other = manifest.folded(manifest.row_digest(F.col("id") + 1), F.col("path"))
    assert manifest.prove(docs.withColumn("all", F.lit(1)), "all", "id", "leaf").where(other == F.col("root")).count() == 0


def test_marks_in_texts_come_back():
    rng = random.Random(3)
    marks = ["#", "##", "### ", ": ", ":", "\\", "<", "/", "</turn>", "</turn>\n", "\n", "turn>", "user", "é"]
    for _ in range(3000):
        said = [("".join(rng.choices(marks, k=rng.randint(0, 4))), "".join(rng.choices(marks, k=rng.randint(0, 9)))) for _ in range(3)]
        made = [chat_windows.marked(role, text) for role, text in said]
        assert list(chat_windows.turns_of("".join(turn for turn, _ in made))) == said
        assert all(turn.count("</turn>") == turn.count("### ") == 1 for turn, _ in made)


@pytest.mark.parametrize("block", [8, 1024])
def test_each_turn_is_learnt_once(spark, monkeypatch, block):
    monkeypatch.setattr(chat_windows, "BLOCK_TURNS", block)
    rng = random.Random(2)
    # Made-up chat turns: a short conversation, a long one, and one with odd rows.
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello " * 20)]
    rows += [(2, i, ["assistant", "user"][i % 2] if i else "system", f"turn {i} " + "word " * rng.randint(0, 30)) for i in range(40)]
    rows += [(3, 0, None, None), (3, 0, None, None), (3, None, "assistant", "no number"), (3, 5, "assistant", "long " * 500), (None, 1, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("other"))
    ordered: dict = {}
    for conv_id, _, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        ordered.setdefault(conv_id, []).append((role or "", text or ""))

    encoder, seen = Tokenizer.from_file(TOKENIZER), {}
    found = chat_windows.windows(turns, TOKENIZER, size=100, history=30).collect()
    for w in sorted(found, key=lambda w: (w.conv_id or 0, w.block, w.window)):
        said = list(chat_windows.turns_of(w.text))
        assert w.n_tokens == len(encoder.encode(w.text, add_special_tokens=False).ids)
        assert w.n_tokens <= 100 or len(said) - w.repeated == 1
        assert ordered[w.conv_id][0][0] != "system" or said[0] == ordered[w.conv_id][0]
        assert [chat_windows.unescape(w.text[s.start: s.end]) for s in w.loss] == [t for r, t in said[w.repeated:] if r == "assistant"]
        before = seen.setdefault(w.conv_id, [])
        assert all(turn in before for turn in said[: w.repeated])
        before += said[w.repeated:]
    assert seen == ordered

    got = {r.conv_id: r for r in chat_windows.format_and_read_back(turns, TOKENIZER, size=100, history=30).collect()}
    assert got.keys() == ordered.keys()
    for conv_id, said in ordered.items():
        learnt = "".join(t for r, t in said if r == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(said), _sha("".join(f"{a}\n{b}\n" for a, b in said)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), _sha(learnt))
        assert r.formatted_chars == sum(len(w.text) for w in found if w.conv_id == conv_id)


def _lloyd(parts: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    books = parts[:entries].transpose(1, 0, 2).copy()

    def distances() -> np.ndarray:
        return ((parts[:, :, None] - books[None]) ** 2).sum(-1)

    for _ in range(rounds):
        at = distances().argmin(2)
        for p in range(parts.shape[1]):
            for k in range(books.shape[1]):
                if (at[:, p] == k).any():
                    books[p, k] = parts[at[:, p] == k, p].sum(0) // (at[:, p] == k).sum()
    return books, distances().argmin(2), distances().min(2).sum(1)


@pytest.mark.parametrize(("residents", "rounds"), [(1 << 20, 2), (7, 3)])
def test_codes_equal_those_of_plain_rounds(spark, residents, rounds):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.4, (150, 8)).astype(np.float32)]
    vectors += [vectors[3]] * 60 + [[1e9] * 8]  # many copies, and components beyond the bound
    rows = [(i * 37 % 211, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [0.5] * 7 + [None], 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("-inf")] * 8, 1, "x"), (904, [], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string").repartition(4)
    whole = vector_codes.whole_vectors(table)
    books = vector_codes.learn(whole, positions=4, entries=10, rounds=rounds, residents=residents)
    got = {r.vec_id: (r.label, r.code, r.error) for r in vector_codes.encode(whole, books).collect()}

    ordered = sorted(rows)
    numbers = np.clip(np.floor(np.array([r[1] for r in ordered], np.float32).astype(float) * 256), -vector_codes.LIMIT, vector_codes.LIMIT).astype(np.int64)
    want, at, error = _lloyd(numbers.reshape(-1, 4, 2), 10, rounds)
    assert (books == want).all()
    assert got == {r[0]: (r[2], "".join(f"{i:02x}" for i in a), e) for r, a, e in zip(ordered, at, error, strict=True)}


def test_empty_and_unlike_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.encode(vectors, vector_codes.learn(vectors)).count() == 0
    short = spark.createDataFrame([(1, [0.5], 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.encode(short, vector_codes.learn(short)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_windows.format_and_read_back(turns, TOKENIZER).count() == 0
    rows = spark.createDataFrame([], "id long, part string, leaf string")
    assert manifest.prove(rows, "part", "id", "leaf").count() == 0
