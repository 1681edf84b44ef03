"""The main text of web pages, by a recurrent network that labels every block.

A page becomes the sequence of its text blocks.  Each block has a vector for
its tag path (the elements around it with their classes, ids and roles), one
for its words and a few measures such as the share of link text.  A long
short-term memory reads the sequence in both directions, so a block is judged
in the context of the whole page.

No page carries labels.  The network is therefore trained on page layouts that
are put together here from words of the given pages, where the part that each
block belongs to is known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAIN = 0.1  # of the layouts have neither classes nor ids
TRAIN_PAGES = 200  # pages whose words fill the training layouts
LAYOUTS, STEPS, UNITS, PATH, NAMES = 600, 150, 12, 12, 2048

# What is not closed must not be looked for again from every later tag, so a tag ends before the next "<".
_MORE = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)(?=[\s/>]){_MORE}(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<more>{_MORE})>|<[!?][^<>]*+>|(?P<text>[^<]+|<)", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A head may lack its end tag and has no text of its own besides the title, so it counts as empty.
_VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
# Elements whose text is not shown on the page.  The first few have no blocks inside: one of these ends them.
_HIDDEN_BEFORE_BLOCK = frozenset("title svg select".split())
_HIDDEN = _HIDDEN_BEFORE_BLOCK | frozenset("noscript template iframe object textarea".split())
_BLOCK = frozenset("address article aside blockquote body center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
_CLOSED_BY_BLOCK = frozenset(("p", "b", "i", "em", "strong", "span", "font", "a"))
# Elements whose end tag may be left out end where one of the same kind begins, up to the list or table around them.
_CELLS, _ROWS, _TERMS = ("td", "th"), ("tr", "td", "th"), ("dt", "dd")
_SECTIONS = ("thead", "tbody", "tfoot", *_ROWS)
_ENDS = {"li": ("li",), "dt": _TERMS, "dd": _TERMS, "td": _CELLS, "th": _CELLS, "tr": _ROWS, "thead": _SECTIONS, "tbody": _SECTIONS, "tfoot": _SECTIONS}
_AROUND_ITEMS = frozenset("ul ol dl table menu".split())
NEAREST = 48  # open elements around a block that make up its path

# Names of page parts as they appear in tags, classes and ids: the main text, and everything around it.
MAIN = (["article"], ["main"], ["main", "article"], ["div.content"], ["div.post", "div.entry-content"], ["div.article-body"], ["section.story"],
        ["div.main-content", "div.text"], ["div#content", "article"], ["div.page", "main#main"], ["td.body"])
AROUND = (["nav", "ul", "li"], ["div.menu", "ul", "li"], ["header", "div.logo"], ["header.site-header"], ["div.header"], ["div#header", "div.top"], ["footer"],
          ["div.footer"], ["div#footer", "div.copyright"], ["aside"], ["div.sidebar"], ["aside.sidebar", "div.widget"], ["div.ad"], ["div.ads"], ["div.advert"],
          ["div.advertisement"], ["div.sponsored"], ["div.promo"], ["div.banner"], ["div.cookie-notice"], ["div.cookie-banner"], ["div.notice"],
          ["div.consent"], ["div.alert"], ["div.popup"], ["form"], ["div.newsletter", "form"], ["form.search"], ["form.login", "div"], ["div.comments", "div.comment"],
          ["section#comments", "article.comment"], ["ol.comment-list", "li.comment"], ["div.replies", "div.reply"], ["section.comments"], ["div#disqus-thread", "div"],
          ["div.fb-comments", "div"], ["div.discussion", "div.message"], ["section.responses", "article.response"], ["div.reader-comments", "p"], ["div.related", "ul", "li"],
          ["div.share"], ["div.social"], ["div.breadcrumb"], ["div.tags"], ["div.subscribe"], ["p.copyright"], ["div.legal"], ["header"], ["header"], ["header", "div"])
# Names of boxes around a whole page, or most of it, which say nothing about a block.
WRAPPERS = ([], ["div"], ["div", "div"], ["div.wrapper"], ["div.container", "div.row"], ["div#page", "div.site"], ["div.has-sidebar"], ["div.no-banner", "div"],
            ["div.with-menu"], ["div.layout", "div.has-header"], ["div.no-comments"], ["table", "tr", "td"])


def blocks(page: str | None) -> list[tuple[list[str], str, float]]:
    """``(path, text, share of link text)`` of each text block; null and empty pages have none."""
    found: list[tuple[list[str], str, float]] = []
    open_tags: list[tuple[str, list[str]]] = []
    count, inner = Counter(), Counter()  # open tags, and those in the element that is not shown
    parts: list[str] = []
    linked = hidden = 0  # hidden: how many tags are open up to and with the element that is not shown

    def begin(tag: str, names: list[str]) -> None:
        open_tags.append((tag, names))
        count[tag] += 1
        inner[tag] += hidden > 0

    def end(left: int) -> None:
        while len(open_tags) > left:
            tag = open_tags.pop()[0]
            count[tag] -= 1
            inner[tag] -= hidden > 0

    def last(tag: str) -> int:
        at = len(open_tags) - 1
        while open_tags[at][0] != tag:
            at -= 1
        return at

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append(([name for _, names in open_tags[-NEAREST:] for name in names], text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page or ""):
        text, tag = token["text"], (token["tag"] or "").lower()
        if hidden and tag:
            shut = token["end"]
            if shut and inner[tag]:
                end(last(tag))
                hidden = hidden if len(open_tags) >= hidden else 0
                continue
            # An element without an end tag ends with the one around it, or where what follows cannot be inside.
            if (tag not in _INLINE and count[tag] > inner[tag]) if shut else tag == "body" or (
                    tag in _BLOCK and open_tags[hidden - 1][0] in _HIDDEN_BEFORE_BLOCK and not inner["foreignobject"]):
                end(hidden - 1)
                hidden = 0
            else:
                if not shut and tag not in _VOID and not token["more"].endswith("/"):
                    begin(tag, [])
                continue
        if text is not None:
            if hidden:
                continue
            parts.append(text)
            if count["a"]:
                linked += len(text)
        elif tag == "br":
            parts.append(" ")
        elif tag in _HIDDEN:
            if not token["end"] and not token["more"].endswith("/"):
                begin(tag, [])
                hidden = len(open_tags)
                inner.clear()
                inner[tag] = 1
        elif tag:
            if tag not in _INLINE:
                flush()
                while not token["end"] and open_tags and open_tags[-1][0] in _CLOSED_BY_BLOCK:
                    end(len(open_tags) - 1)
            if token["end"]:
                if count[tag]:
                    end(last(tag))
            elif tag not in _VOID:
                before = _ENDS.get(tag, ())
                if any(count[t] for t in before):
                    at = left = len(open_tags)
                    while at and open_tags[at - 1][0] not in _AROUND_ITEMS:
                        at -= 1
                        left = at if open_tags[at][0] in before else left
                    end(left)
                # The whole page is inside these two, so their names tell no block from another.
                named = "" if tag in ("html", "body") else " ".join("".join(x) for x in _NAMED.findall(token["more"])).lower()
                begin(tag, [] if tag in _INLINE else [tag, *(f".{w}" for w in re.findall(r"[a-z]+", named))])
    flush()
    return found


def _features(page: list[tuple[list[str], str, float]]) -> tuple[list[np.ndarray], np.ndarray]:
    paths = [np.array([zlib.crc32(name.encode()) % NAMES for name in path or ["-"]]) for path, _, _ in page]
    rows = np.zeros((len(page), 12))
    for row, (_, text, linked) in zip(rows, page, strict=True):
        words = text.split()
        row[:4] = np.log1p(len(words)) / 4, linked, text[-1] in ".!?", np.mean([len(w) for w in words[:50]]) / 10
        hashes = np.array([zlib.crc32(w.lower().encode()) for w in words])
        row[4:] = np.bincount(hashes % 8, minlength=8) / len(words) - 0.125
    return paths, rows


class Labeller:
    """A bidirectional LSTM over the blocks of a page; its parameters are plain arrays."""

    def __init__(self, seed: int = 0):
        rng, size = np.random.default_rng(seed), PATH + 12
        self.p = {"names": rng.normal(0, 0.3, (NAMES, PATH)), "out": rng.normal(0, 0.3, 2 * UNITS + size), "bias": np.zeros(1)}
        for way in "fb":
            self.p[way] = rng.normal(0, 0.2, (size + UNITS + 1, 4 * UNITS))

    def _pack(self, pages: list) -> tuple[np.ndarray, np.ndarray, list]:
        longest = max(len(rows) for _, rows in pages)
        x, mask, names = np.zeros((longest, len(pages), PATH + 12)), np.zeros((longest, len(pages))), []
        for i, (paths, rows) in enumerate(pages):
            mask[: len(rows), i] = 1
            x[: len(rows), i, PATH:] = rows
            for t, path in enumerate(paths):
                x[t, i, :PATH] = self.p["names"][path].mean(0)
                names.append((t, i, path))
        return x, mask, names

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        n = x.shape[1]
        h, c, steps, out = np.zeros((n, UNITS)), np.zeros((n, UNITS)), [], np.zeros((*x.shape[:2], UNITS))
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            z = np.concatenate([x[t], h, np.ones((n, 1))], 1)
            a = z @ self.p[way]
            gates, new = 1 / (1 + np.exp(-a[:, : 3 * UNITS])), np.tanh(a[:, 3 * UNITS:])
            i, f, o = np.split(gates, 3, 1)
            m, before = mask[t][:, None], c
            c = (f * before + i * new) * m
            h = o * np.tanh(c) * m
            out[t] = h
            steps.append((t, z, i, f, o, new, before, c, m))
        return out, steps

    def scores(self, pages: list) -> list[np.ndarray]:
        """The probability of each block of each page to be main text."""
        x, mask, _ = self._pack(pages)
        y = np.concatenate([self._read(x, mask, "f")[0], self._read(x, mask, "b")[0], x], 2) @ self.p["out"] + self.p["bias"]
        return [1 / (1 + np.exp(-y[: len(rows), i])) for i, (_, rows) in enumerate(pages)]

    def gradient(self, pages: list, labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks, by backpropagation through the page."""
        x, mask, names = self._pack(pages)
        read = {way: self._read(x, mask, way) for way in "fb"}
        seen = np.concatenate([read["f"][0], read["b"][0], x], 2)
        want = np.zeros(mask.shape)
        for i, one in enumerate(labels):
            want[: len(one), i] = one
        error = (1 / (1 + np.exp(-(seen @ self.p["out"] + self.p["bias"]))) - want) * mask / mask.sum()
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        g["out"], g["bias"][0] = np.einsum("tn,tnk->k", error, seen), error.sum()
        back = error[:, :, None] * self.p["out"]
        dx = back[:, :, 2 * UNITS:].copy()
        for k, way in enumerate("fb"):
            dh, dc = np.zeros(read[way][0].shape[1:]), np.zeros(read[way][0].shape[1:])
            for t, z, i, f, o, new, before, c, m in reversed(read[way][1]):
                dh = (dh + back[t, :, k * UNITS: (k + 1) * UNITS]) * m
                tanh = np.tanh(c)
                dc = (dc + dh * o * (1 - tanh**2)) * m
                da = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - new**2)], 1)
                g[way] += z.T @ da
                dz = da @ self.p[way].T
                dx[t] += dz[:, : PATH + 12]
                dh, dc = dz[:, PATH + 12: -1], dc * f
        for t, i, path in names:
            np.add.at(g["names"], path, dx[t, i, :PATH] / len(path))
        return g


def _layout(rng: np.random.Generator, words: list[str]) -> tuple[list, np.ndarray]:
    """A made-up page: parts around the main text in random order, with the label of each block.

    Some pages have no classes or ids at all.
    """
    wrapper, plain = WRAPPERS[rng.integers(0, len(WRAPPERS))], rng.random() < PLAIN

    def text(low: int, high: int) -> str:
        at = rng.integers(0, len(words), int(np.exp(rng.uniform(np.log(low), np.log(high)))))
        return " ".join(words[i] for i in at) + rng.choice(["", "."])

    def path(parts: list[str], last: str) -> list[str]:
        names = ["html", "body"]
        for part in [*wrapper, *parts]:
            tag, *more = re.split(r"[.#-]", part)
            names += [tag, *(f".{w}" for w in more if not plain)]
        return names + ([last] if last else [])

    page, labels = [], []

    def around(n: int) -> None:
        for i in rng.integers(0, len(AROUND), n):
            for _ in range(int(rng.integers(1, 5))):
                page.append((path(AROUND[i], rng.choice(["", "p", "div", "h3"])), text(1, 60), float(rng.choice([0, 0, 1]))))
                labels.append(0)

    around(int(rng.integers(0, 5)))
    main = MAIN[rng.integers(0, len(MAIN))]
    for k in range(int(rng.integers(1, 15))):
        last = str(rng.choice(["h1", "h2", "p"])) if k == 0 else str(rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", ""]))
        page.append((path([*main, "header"] if k == 0 and rng.random() < 0.3 else main, last), text(1, 200), float(rng.random() < 0.05)))
        labels.append(1)
        if rng.random() < 0.03:
            page.append((path([*main, *AROUND[rng.integers(12, 20)]], ""), text(1, 40), 0.0))
            labels.append(0)
    around(int(rng.integers(0, 5)))
    return page, np.array(labels, float)


def train(pages: DataFrame, sample: int = TRAIN_PAGES, seed: int = 0) -> Labeller:
    """Train on layouts filled with words of at most ``sample`` pages, chosen by a hash of their ids."""
    # The ids are chosen first, so that no other page leaves its task.
    chosen = pages.where(F.length("html") > 0).select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    rows = pages.join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.min("html")).collect()
    words = [w for _, page in sorted(rows) for _, text, _ in blocks(page) for w in text.split()] or ["word"]
    rng, model = np.random.default_rng(seed), Labeller(seed)
    made = [_layout(rng, words) for _ in range(LAYOUTS)]
    inputs, labels = [_features(page) for page, _ in made], [one for _, one in made]
    mean, square = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        at = rng.choice(LAYOUTS, 60, replace=False)
        for k, g in model.gradient([inputs[i] for i in at], [labels[i] for i in at]).items():
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g**2
            model.p[k] -= 0.02 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Blocks of main text follow each other in page order with an empty line between them; a null or empty
    page, or one without main text, gives an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 64) for i in range(0, len(whole), 64)):
                found = [blocks(page) for page in batch["html"].to_pylist()]
                full = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
                texts = [""] * len(batch)
                for group in (full[i: i + 16] for i in range(0, len(full), 16)):
                    for i, scores in zip(group, model.scores([_features(found[i]) for i in group]), strict=True):
                        texts[i] = "\n\n".join(text for (_, text, _), s in zip(found[i], scores, strict=True) if s >= 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
