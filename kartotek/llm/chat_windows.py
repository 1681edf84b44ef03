r"""Format conversations as training texts of bounded length.

A turn becomes ``### role: text</turn>`` and a line break.  These marks cannot
occur in a role or a text, since a backslash is put into whatever looks like
one, and before every backslash; taking the backslashes out again gives the
text back.

A conversation that is longer than a window continues in further ones.  Sums of
the turns' tokens tell where a window ends, always between two turns.  Every
window starts with the conversation's system turn and repeats some of what was
said just before.  A model learns from each assistant turn once: the loss mask
leaves out the repeated ones.

Turns are dealt by conversation and by blocks of turn numbers, so a
conversation that holds most of all turns is formatted by many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.llm.storage import stored
from kartotek.llm.tokens import Encoder

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256  # that a window repeats at most, besides the system turn
HISTORY_TURNS = 4  # of one block that the next one may repeat
BLOCK_TURNS = 1024
LAST_BLOCK = 1 << 40  # of turns without a number

END = "</turn>\n"
_MARKED = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
_HEAD = re.compile(r"### ((?:[^\\:]|\\.)*): ", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)
_OWN, _BEFORE, _SYSTEM = 0, 1, 2  # a turn of the block itself, one from the end of the block before, the system turn


def escape(text: str) -> str:
    return _MARKED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked(role: str | None, text: str | None) -> tuple[str, int]:
    """A turn with its marks, and the place where its text begins."""
    head = f"### {escape(role or '').replace(':', '\\:')}: "
    return f"{head}{escape(text or '')}{END}", len(head)


def turns_of(window: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn in a window."""
    at = 0
    while at < len(window):
        head = _HEAD.match(window, at)
        if not head:
            raise ValueError(f"no turn at {at}")
        end = window.index(END, head.end())
        yield unescape(head[1]), unescape(window[head.end(): end])
        at = end + len(END)


def spans(tokens: np.ndarray, first: int, system: int, size: int, history: int) -> Iterator[tuple[int, int, int]]:
    """``(start, new, end)`` of each window over turns with so many tokens; those before ``new`` are repeated.

    Turns before ``first`` are only there to be repeated; ``system`` counts the tokens that every window
    has besides.  A turn that is too long for any window has one of its own.
    """
    sums, room = np.concatenate([[0], np.cumsum(tokens)]), size - system
    new = first
    while new < len(tokens):
        start = int(np.searchsorted(sums, max(sums[new] - history, sums[new + 1] - room), "left"))
        start = min(start, new)
        end = max(new + 1, int(np.searchsorted(sums, sums[start] + room, "right")) - 1)
        yield start, new, end
        new = end


def _block(turn: Column) -> Column:
    return F.when(turn.isNull(), LAST_BLOCK).otherwise(F.greatest(F.lit(0), F.floor(turn / BLOCK_TURNS)))


def _blocks(turns: DataFrame) -> DataFrame:
    """The turns by ``conv_id`` and ``block``, with those that a block repeats from before it."""
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    block = _block(F.col("turn"))
    own = F.struct(block.alias("block"), F.lit(_OWN).alias("kind"))
    late = (F.col("turn") >= 0) & (F.pmod("turn", F.lit(BLOCK_TURNS)) >= BLOCK_TURNS - HISTORY_TURNS)
    places = F.when(late, F.array(own, F.struct((block + 1).alias("block"), F.lit(_BEFORE).alias("kind")))).otherwise(F.array(own))
    placed = turns.select("*", F.explode(places).alias("place")).select("conv_id", "place.*", "turn", "role", "text")
    # Only conversations of several blocks need their first turn again.  They are stored first, so that Spark
    # knows how few they are and joins them without moving all texts.
    later = stored(turns.where(block > 0).select(F.col("conv_id").alias("id"), block.alias("block")).distinct(), "chat-windows")
    first = turns.where(F.col("turn").isNotNull()).join(later.select("id").distinct(), F.col("conv_id").eqNullSafe(F.col("id")), "left_semi").groupBy("conv_id").agg(
        F.min(F.struct("turn", "role", "text")).alias("first")).where("first.role = 'system'")
    again = later.join(first, F.col("conv_id").eqNullSafe(F.col("id"))).select("conv_id", "block", F.lit(_SYSTEM).alias("kind"), "first.*")
    return placed.unionByName(again)


class _Block:
    """The turns of one block that have no window yet."""

    def __init__(self, key: tuple):
        self.key, self.windows = key, 0
        self.system: tuple[str, str, int, int] | None = None
        self.turns: list[tuple[str, str, int, int]] = []  # role, marked turn, where its text begins, tokens
        self.first = 0  # of the turns that are new

    def add(self, kind: int, role: str, turn: str, begin: int, tokens: int) -> None:
        one = (role, turn, begin, tokens)
        if kind == _SYSTEM or not self.key[1] and not self.windows and not self.turns and role == "system":
            self.system = one
        if kind != _SYSTEM:
            self.turns.append(one)
            self.first += kind == _BEFORE

    def close(self, size: int, history: int) -> Iterator[tuple]:
        """The windows of all turns so far; the last turns stay to be repeated."""
        tokens = np.array([t[3] for t in self.turns], np.int64)
        for start, new, end in spans(tokens, self.first, self.system[3] if self.system else 0, size, history):
            shown = self.turns[start:end]
            repeated = new - start
            if self.system and all(t is not self.system for t in shown):
                shown, repeated = [self.system, *shown], repeated + 1
            at, loss = 0, []
            for i, (role, turn, begin, _) in enumerate(shown):
                if i >= repeated and role == "assistant":
                    loss.append({"start": at + begin, "end": at + len(turn) - len(END)})
                at += len(turn)
            yield *self.key, self.windows, "".join(t[1] for t in shown), repeated, loss, sum(t[3] for t in shown)
            self.windows += 1
        self.turns = self.turns[-HISTORY_TURNS:]
        self.first = len(self.turns)


WINDOWS = "conv_id long, block long, window long, text string, repeated int, loss array<struct<start:int,end:int>>, n_tokens long"


def windows(turns: DataFrame, tokenizer: str, size: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """``(conv_id, block, window, text, repeated, loss, n_tokens)`` for ``turns(conv_id, turn, role, text)``.

    Ordered by block and window, the windows of a conversation hold each of its turns once as a new one;
    the first ``repeated`` turns of a window are from earlier ones.  ``loss`` has the places in ``text``,
    in code points, that a model learns from.  Only a turn that is too long by itself makes a window
    exceed ``size`` tokens.  A null text or role is an empty one, a null turn number comes last, equal
    numbers are ordered by role and text, and repeated rows are repeated turns.  Rows without ``conv_id``
    are one conversation.  Other columns are ignored.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("n_tokens", pa.int64())])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block = Encoder(tokenizer), None
        for whole in batches:
            for batch in (whole.slice(i, BLOCK_TURNS) for i in range(0, len(whole), BLOCK_TURNS)):
                ids, nos, kinds, roles, texts = (batch[c].to_pylist() for c in ("conv_id", "block", "kind", "role", "text"))
                turns = [marked(role, text) for role, text in zip(roles, texts, strict=True)]
                tokens = encode.encode(pa.array([t for t, _ in turns], pa.large_string()))
                rows: list[tuple] = []
                for *key, kind, role, (turn, begin), found in zip(ids, nos, kinds, roles, turns, tokens, strict=True):
                    if block is None or block.key != tuple(key):
                        rows += block.close(size, history) if block else ()
                        block = _Block(tuple(key))
                    elif len(block.turns) >= 2 * BLOCK_TURNS:  # only where turn numbers repeat
                        rows += block.close(size, history)
                    block.add(kind, role or "", turn, begin, len(found))
                yield made(rows)
        yield made(list(block.close(size, history)) if block else [])

    order = ["conv_id", "block", F.desc("kind"), "turn", "role", "text"]
    return _blocks(turns).repartition("conv_id", "block").sortWithinPartitions(*order).mapInArrow(form, WINDOWS)


def _contents(found: DataFrame) -> DataFrame:
    """What windows hold that come conversation by conversation and in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now = None

        def close() -> None:
            if now:
                done.append((now["id"], now["turns"], now["all"].hexdigest(), now["learnt"], now["loss"].hexdigest(), now["chars"]))

        def made() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [()] * len(names)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for conv_id, text, repeated, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "repeated", "loss")), strict=True):
                if now is None or now["id"] != conv_id:
                    close()
                    now = {"id": conv_id, "turns": 0, "all": hashlib.sha256(), "learnt": 0, "loss": hashlib.sha256(), "chars": 0}
                for role, said in list(turns_of(text))[repeated:]:
                    now["all"].update(f"{role}\n{said}\n".encode())
                    now["turns"] += 1
                for part in loss:
                    said = unescape(text[part["start"]: part["end"]])
                    now["loss"].update(said.encode())
                    now["learnt"] += len(said)
                now["chars"] += len(text)
            yield made()
        close()
        yield made()

    return found.select("conv_id", "text", "repeated", "loss").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_and_read_back(turns: DataFrame, tokenizer: str, **options: int) -> DataFrame:
    """Format ``turns`` and return what a reader of the windows finds, one row for each conversation.

    The columns are ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break of
    every turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    A digest needs a conversation's text in order.  The windows of most conversations are in one block and
    are read where they were made; only those of several blocks are brought together.
    """
    many = stored(turns.where(_block(F.col("turn")) > 0).select(F.col("conv_id").alias("id")).distinct(), "chat-windows")
    same = F.col("conv_id").eqNullSafe(F.col("id"))
    short, long = turns.join(many, same, "left_anti"), turns.join(many, same, "left_semi")
    apart = windows(long, tokenizer, **options).repartition("conv_id").sortWithinPartitions("conv_id", "block", "window")
    return _contents(windows(short, tokenizer, **options)).unionByName(_contents(apart))
