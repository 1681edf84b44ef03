"""Each corpus operator on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kartotek.llm import (
    exact_dedup,
    fingerprints,
    html_text,
    line_dedup,
    lm_scoring,
    mixing,
    ngram_join,
    packing,
    token_files,
    toxicity,
)
from kartotek.llm.tokens import Encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, place string, item long, row string, bucket int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 60))) for _ in range(12)]
    near = [b.replace(b.split()[7], "changed", 1) for b in base[:6]]
    lines = ["\n".join(rng.sample(base, 3)) for _ in range(5)]
    return [None, "", " \t\n", "one", "one", "a b c d e", *base, *base[:3], *near, *lines, " ".join(rng.choices(words, k=6000)), "Å é\x1c <|endoftext|>\r\n"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = _texts()
    found = [(i * 7 % 101, t, ["a", "b", None, "Z"][i % 4], len(t or ""), "p", 1, "r", 0) for i, t in enumerate(texts)]
    return [*found, found[8], (None, "no id at all here", "a", 17, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(2)
    marks = [" ", "\n", "\x1c", "\u0085", " ", " ", "a", "B", "1", "!", "é", "'s", "\r", "<|endoftext|>", "中", "”"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 25))) for _ in range(3000)]
    encoder = Encoder(TOKENIZER)
    plain = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [x.ids for x in plain]


def test_a_word_is_learnt_once_whatever_punctuation_follows():
    encoder, plain = Encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    texts = [" straße" + mark for mark in ["", ".", ",", "?", "!!"]] + [" end" + mark for mark in ["", ".", ",", "?", "!!"]]
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    assert len(encoder._hashes) == 2 + 4  # the words and the marks

    # Made-up mixtures of everything that splits a text or seems to.
    parts = ["a", "Z", "é", "×", "ß", "ɏ", "ʰ", "\u0301", " ", "  ", "\n", "\xa0", "\u2003", ".", ",", "'", "'s", "-", "|", "<|endoftext|>", "1", "½", "漢", "—", "the"]
    rng = random.Random(11)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)]
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("digest", [exact_dedup.content_hash, lambda text: F.length(text)])
def test_equal_texts_share_one_kept_row_even_if_hashes_collide(docs, rows, digest):
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault(row[1] or "", []).append(row[0])
    got = exact_dedup.exact_duplicates(docs, digest=digest).collect()
    want = sorted((str(i), min(x for x in ids if x is not None) if any(x is not None for x in ids) else None, len(ids))
                  for ids in groups.values() for i in ids)
    assert sorted((str(r.doc_id), r.keep_id, r.group_size) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got if r.doc_id is not None)


def test_mix_meets_targets(docs, rows):
    got = mixing.mix_sources(docs).collect()
    sizes: dict = {}
    for row in rows:
        sizes[row[2]] = sizes.get(row[2], 0) + len(WORD.findall(row[1] or ""))
    weight = dict(zip(sorted((s for s in sizes if s), key=str.encode) + [None], [5, 2, 1, 5], strict=True))
    budget, level = 1.5 * sum(sizes.values()), 0.0
    for _ in range(10):
        full = {s for s in sizes if weight[s] * level >= 2 * sizes[s]}
        level = (budget - sum(2 * sizes[s] for s in full)) / max(1, sum(weight[s] for s in sizes if s not in full))
    taken: dict = {}
    for r in got:
        assert r.taken <= 2 * r.size
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert sorted(t for _, t in taken) == pytest.approx(sorted(min(2 * sizes[s], weight[s] * level) for s in sizes))
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))


def test_token_files_round_trip(docs, rows):
    files = token_files.write_token_files(docs, TOKENIZER)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert len(got) == len(ordered)
    for row, found in zip(ordered, got, strict=True):
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (found.doc_id, found.start, found.n_tokens, found.ids) == (row[0], start, len(ids), ids)
        assert found.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_damaged_token_file_is_noticed(tmp_path):
    path = tmp_path / "ids"
    with open(path, "wb") as sink:
        out = token_files.TokenFileWriter(sink, False)
        out.add(1, np.arange(2000, dtype=np.uint32))
        out.close()
    data = bytearray(path.read_bytes())
    data[40] ^= 255  # damaged on purpose
    path.write_bytes(data)
    with pytest.raises(Exception, match="frame|decompress|zstd|corrupt"):
        list(token_files.TokenFile(pa.OSFile(str(path))))


def test_packed_sequences_are_whole_and_gapless(docs, rows):
    got = packing.pack(packing.cut_documents(docs, TOKENIZER).withColumn("item", F.lit("other"))).collect()
    assert all(r["item"] == "other" for r in got)
    want, size = [], packing.SEQUENCE_TOKENS
    for doc_id, text, *_ in rows:
        ids = Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        want += [(str(doc_id), i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    total = sum(r.length for r in got)
    assert len(sequences) <= total / packing.SEQUENCE_TOKENS * 1.1 + 1


def test_repeated_lines_keep_the_earliest(docs, rows):
    seen: set = set()
    variants: set = set()
    want = {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None}):
        kept = []
        for line in text.split("\n"):
            words = tuple(WORD.findall(line))
            gone = False
            if words:
                left = [(words[:i] + words[i + 1:], i) for i in range(len(words))]
                near = len(words) >= line_dedup.NEAR_WORDS
                gone = words in seen or (near and any(v in variants or v[0] in seen for v in left)) or words in variants
                seen.add(words)
                variants.update(left)
                if near:
                    variants.update(v for v, _ in left)
            if not gone:
                kept.append(line)
        want[doc_id, text] = "\n".join(kept)
    got = line_dedup.without_repeated_lines(docs.withColumn("was", F.col("text"))).where("doc_id is not null and was is not null").collect()
    assert got and all(r.text == want[r.doc_id, r.was] for r in got)
    assert all(r.n_chars == len(r.text) for r in got)


def test_short_lines_are_repeats_too(spark):
    texts = ["All rights reserved.\nChapter 1\n\nread the terms before you go on", "All rights reserved.\nChapter 2\n\nread the terms before you move on\nend"]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {0: texts[0], 1: "Chapter 2\n\nend"}


def test_long_texts_are_split_once_not_once_a_line(spark):
    lines = [f"line {i} of many" for i in range(3000)]
    table = spark.createDataFrame([(1, lines[7]), (2, "\n".join(lines))], "doc_id long, text string")
    got = line_dedup.without_repeated_lines(table.where("doc_id > 0"))
    assert got._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 1}


def test_a_short_line_before_does_not_hide_a_repeat(spark):
    lines = ["alpha beta gamma other", "alpha beta gamma delta extra", "alpha beta gamma delta"]
    table = spark.createDataFrame([(0, "\n".join(lines), 5)], "doc_id long, text string, n_lines long")
    got = line_dedup.without_repeated_lines(table).collect()
    assert [tuple(r) for r in got] == [(0, "\n".join(lines[:2]), 3, 1)]


def test_similar_documents_match_all_pairs(docs, rows):
    sets = []
    for row in rows:
        words = WORD.findall((row[1] or "").lower())
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    lowest = {g: min((r[0] for r, x in zip(rows, group, strict=True) if x == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), len(s), str(lowest[g])) for r, s, g in zip(rows, sets, group, strict=True))
    got = ngram_join.similar_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want


def test_unlike_documents_with_equal_prefixes_and_sizes(spark):
    # All join one passage with another; the latter are more common, so that the first makes up every prefix.
    first = " ".join(f"a{i}" for i in range(20))
    others = [" ".join(f"b{k}x{i}" for i in range(20)) for k in range(30)]
    texts = [f"{first} {other}" for other in others] + [" . ".join([*others, f"end{i}"]) for i in range(32)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    candidates = ngram_join.prefixes(ngram_join.shingle_rows(docs, part="all"), ngram_join.PERCENT)
    assert candidates.groupBy("n", "prefix").count().where("count = 30").count() == 1
    got = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: min(i, 30) for i in range(len(texts))}


def _likeness(spark, pairs: list[tuple]) -> list:
    table = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, one string, other string")
    table = fingerprints.fingerprinted(fingerprints.fingerprinted(table, "one", "a"), "other", "b")
    a, b = F.col("a"), F.col("b")
    return table.orderBy("doc_id").select(
        fingerprints.likeness(a, b).alias("found"), "a.digests", F.col("b.digests").alias("others"), "a.sketches", fingerprints.printed(a).alias("text")).collect()


def _piece_words(found: set[int]) -> int:
    return sum(d >> 16 & 63 for d in found)


def test_likeness_is_the_share_of_words_in_common_pieces(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdegiklmnorstuvy", k=rng.randint(2, 9))) for _ in range(3000)]
    long, short = rng.choices(words, k=2000), rng.choices(words, k=80)
    other = rng.choices(words, k=700)
    texts = [(long, [*long[:1000], "another", *long[1001:]]), (short, ["first", *short]), (long, long[:1300] + other), (short, other), (long, other), (long, long)]
    pairs = [(" ".join(a), " ".join(b)) for a, b in texts] + [("", None), ("a", ""), ("x " * 50 + "\n\n y", "x " * 51)]
    got = _likeness(spark, pairs)
    for r in got:
        one, rest = set(r.digests), set(r.others)
        assert r.found == pytest.approx(2 * _piece_words(one & rest) / (_piece_words(one) + _piece_words(rest)) if one | rest else 1)
        assert [d for s in r.sketches for d in s.kept] == r.digests  # every piece is in a sketch
    assert got[0].found > 0.99 and got[1].found > 0.9 and got[6].found == 1
    assert got[0].text == got[2].text != got[1].text


def test_the_next_row_follows_in_descending_order(spark, docs, rows):
    few = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    got = fingerprints.with_next(few, ["doc_id", "text"], "next").collect()
    ordered = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = [(a, b) for a, b in zip(ordered, [*ordered[1:], ordered[0]], strict=True)]
    assert sorted(str(((r.doc_id, r.text), tuple(r.next))) for r in got) == sorted(map(str, want))


def test_pairs_of_terms_are_learnt():
    # Neither term alone marks a text, only both together.
    rng = np.random.default_rng(1)
    texts = [np.unique(np.concatenate([rng.integers(10, 500, 8).astype(np.uint64), np.flatnonzero(rng.random(2) < 0.5).astype(np.uint64)])) for _ in range(3000)]
    labels = np.array([float(t[0] == 0 and t[1] == 1) for t in texts])
    ends = np.cumsum([len(t) for t in texts])
    model = toxicity.fit(np.concatenate(texts), np.stack([np.append(0, ends[:-1]), ends], 1), labels)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    terms = np.concatenate(texts)
    known = np.isin(terms, model.terms)
    scores = model._predict(rows[known], np.searchsorted(model.terms, terms[known]), len(texts))
    assert ((scores >= 0.5) == labels).mean() > 0.97


def test_training_learns_pairs_of_terms_that_say_nothing_alone(spark):
    # Made-up texts: each names one of two groups with one of two verbs, and only who goes with what is toxic.
    rng = random.Random(4)
    made = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in range(3000)]
    texts = [(i, " ".join([f"group{a}", f"verb{b}", *(f"w{rng.randint(0, 2000)}" for _ in range(12))]), int(a == b)) for i, a, b in made]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scored = toxicity.score(rows, toxicity.train(rows, rows)).where(toxicity.fold(F.col("doc_id")) == 0).toPandas()
    assert ((scored.toxicity >= 0.5) == scored.toxic).mean() > 0.95


def test_toxicity_learns_from_landed_labels(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score(docs, toxicity.train(docs, labels)).join(labels, "doc_id").where(toxicity.fold(F.col("doc_id")) == 0).toPandas()
    assert ((scored.toxicity >= 0.5) == scored.toxic).mean() > (scored.toxic == 0).mean()


def test_main_text_of_unlike_layouts(spark):
    pages = [
        "<body><div class=menu><a href=/>Home</a></div><div id='content'><h1>Title &amp; more</h1><p>First  part\nhere.<p>Second <b>part</b>.</div>"
        "<div class='comments'><p>I disagree!</p></div><footer>Legal</footer>",
        "<header><a href=/>Site</a></header><main><article><p>Only text.</p></article></main><aside>Read also</aside><form>Mail <input></form>",
        "", None, "<script>var a='<p>';</script><nav>Menu</nav>",
        "<html><head><title>Site</title><meta charset=utf-8><body><main><article><p>No end of the head.</p></article></main>",
        "<main><article><svg/><p>After a picture.</p></article></main>",
    ]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(table, html_text.train(table)).collect()}
    assert got == {0: "Title & more\n\nFirst part here.\n\nSecond part.", 1: "Only text.", 2: "", 3: "", 4: "", 5: "No end of the head.", 6: "After a picture."}


def test_names_of_the_whole_page_do_not_hide_the_article(spark):
    # A made-up page whose body has classes that name parts it lacks, with comments after the article.
    said = [f"This is paragraph {i} of an article with several words in it." for i in range(5)]
    bodies = ["", "no-banner", "has-sidebar no-banner"]
    pages = [f"<html class='{c}'><body class='{c}'><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title</h1><p>{'<p>'.join(said)}</article>"
             "<div id='disqus-thread'><p>I do not agree with this at all.</p></div><footer>Copyright</footer>" for c in bodies]
    table = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    got = html_text.main_text(table, html_text.train(table)).collect()
    assert [r.text for r in got] == ["\n\n".join(["Title", *said])] * len(bodies)


@pytest.mark.parametrize("part", ["<a ", '<a "', "<!", "<tr><td>x", "<div>x", "<li>x", "<svg><g>", "<div></p>", "<b>x"])
def test_parsing_time_follows_the_length(part):
    def seconds(n: int) -> float:
        start = time.process_time()
        html_text.blocks("<table>" + part * n)
        return time.process_time() - start

    assert seconds(40_000) < 20 * max(seconds(5_000), 0.02)


@pytest.mark.parametrize(("page", "shown"), [
    ("<head><title>Site<p>One", ["One"]),
    ("<head><noscript><img><body><p>One", ["One"]),
    ("<p>One <svg><g><title>x</title><path d=1 /></g></svg>two", ["One two"]),
    ("<svg><path/><p>One", ["One"]),
    ("<div><object data=x>other<p>text</div><p>One", ["One"]),
    ("<script src=x /><p>One<style>p {}</style>", ["One"]),
])
def test_hidden_elements_end_where_they_must(page, shown):
    assert [text for _, text, _ in html_text.blocks(page)] == shown


def test_likely_order_scores_higher(spark):
    rng = random.Random(3)
    text = " ".join("the cat sat on a mat and" for _ in range(60))
    shuffled = text.split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([(i, text) for i in range(40)] + [(99, None)], "doc_id long, text string")
    words = lm_scoring.count_words(docs)
    network = lm_scoring.train(docs, words)
    asked = spark.createDataFrame([(1, text), (2, " ".join(shuffled)), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in lm_scoring.score(asked, words, network).collect()}
    assert got[1].per_word > got[2].per_word
    assert got[3].log_likelihood == got[4].log_likelihood == 0 and got[3].per_word is None


def test_every_word_is_predicted_from_its_neighbours(spark):
    # Made up for the test: rare words that are alike but for the words around them.
    docs = spark.createDataFrame(
        [(i, f"the cat {'in' if i % 2 else 'on'} w{i % 400} {'here' if i % 2 else 'there'} a dog") for i in range(4000)]
        + [(5000 + i, " ".join(f"f{j}" for j in range(100))) for i in range(20)], "doc_id long, text string")
    words = lm_scoring.count_words(docs)
    model = lm_scoring.train(docs, words)
    asked = spark.createDataFrame(
        [(i, f"the cat {'in' if (i + i // 400) % 2 else 'on'} w{i % 400} {'here' if (i + i // 400) % 2 else 'there'} a dog") for i in range(800)],
        "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in lm_scoring.score(asked, words, model).collect()}
    assert sum(got[i] > got[i + 400] for i in range(400)) > 390


@pytest.mark.parametrize("text", ["hello", "again"])
def test_every_word_is_learnt_from(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert (lm_scoring.train(docs, lm_scoring.count_words(docs)).weights != lm_scoring.Network().weights).any()


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    words = lm_scoring.count_words(empty)
    for found in (
        exact_dedup.exact_duplicates(empty), mixing.mix_sources(empty), mixing.mixed_documents(empty), ngram_join.one_of_each_group(empty),
        token_files.read_token_files(token_files.write_token_files(empty, TOKENIZER)), packing.pack(packing.cut_documents(empty, TOKENIZER)),
        line_dedup.without_repeated_lines(empty), fingerprints.with_next(fingerprints.fingerprinted(empty, "text", "own"), ["own"], "next"), toxicity.score(empty, toxicity.train(empty, labels)),
        html_text.main_text(pages, html_text.train(pages)), lm_scoring.score(empty, words, lm_scoring.train(empty, words)),
    ):
        assert found.count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert ngram_join.one_of_each_group(docs).columns == docs.columns
