"""Directory search: one search with parameters, and a whole log of searches.

One search ANDs its active criteria into a single ``Column`` predicate (see
:mod:`kartotek.functions.patterns` for the rules); Catalyst pushes key and
postal-code equality into the scan of a stored directory.

Replaying a log of searches must count, per request, the matching directory
rows.  Comparing every request with every row would be a cross join, so the
replay instead builds an inverted index of the directory and joins each
distinct search to the rows of its most selective index key:

* ``id``   the organisation number of an identifier criterion,
* ``pn``   the postal code of a postal-code criterion,
* ``eq``   the whole folded value of a pattern without wildcards,
* ``g3``   a trigram of a pattern's literal text (a match must contain it),
* ``g2``/``g1`` a bigram or character when the literal runs are shorter,
* ``ln``/``lge`` the exact or minimum length of a pattern of wildcards only.

Each candidate key's directory frequency is counted, and every search keeps
its rarest key.  Where that key decides the match, its frequency is the answer.
The other searches meet the rows under their key and verify all criteria there:
a search on one text column meets the column's distinct values with their
counts, any other the directory rows.  Matches are counted where they are
found, so no pair of a search and a row is ever moved.  Searches with no active
criterion use the ``all`` key that every row has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions import patterns as PT
from kartotek.functions.text import ascii_lower
from kartotek.operators.registry import BROADCAST_KEYS
from kartotek.sources.snapshots import checkpointed, spread

BROADCAST_SEARCHES = 250_000  # of a few hundred bytes each


def search(
    directory: DataFrame,
    postnummer: str = "",
    name: str = "",
    adresse: str = "",
    poststed: str = "",
    land: str = "",
    landkode: str = "",
    identifier: str = "",
) -> DataFrame:
    """Rows meeting every active criterion; with none active, every row.

    Raises :class:`~kartotek.functions.patterns.InvalidCriterion` for an
    active postal code or identifier that is not all digits.
    """
    code = PT.parse_postcode(postnummer)
    key = PT.parse_identifier(identifier)
    preds: list[Column] = []
    if code is not None:
        preds.append(F.col("postnummer") == F.lit(code))
    for column, text in (("name", name), ("adresse", adresse), ("poststed", poststed), ("land", land), ("landkode", landkode)):
        if text:
            preds.append(PT.matches_pattern(column, text))
    if key is not None:
        preds.append(F.col(C.IDENTIFIER) == F.lit(key).cast("bigint"))
    return directory.where(reduce(lambda a, b: a & b, preds, F.lit(True)))


def filter_postcode(directory: DataFrame, code: str) -> DataFrame:
    return search(directory, postnummer=code)


def filter_identifier(directory: DataFrame, text: str) -> DataFrame:
    return search(directory, identifier=text)


def filter_like(directory: DataFrame, column: str, pattern: str) -> DataFrame:
    if column not in C.PATTERN_CRITERIA:
        raise ValueError(f"pattern search is on one of {C.PATTERN_CRITERIA}, not {column!r}")
    return search(directory, **{column: pattern})


# ----------------------------------------------------------------------------
# Logged requests


def classify_requests(requests: DataFrame) -> DataFrame:
    """Per request: ``active``, ``ignored``, ``error`` and output ``format``.

    ``active``/``ignored`` list criterion names in the fixed criterion order,
    joined by ',' ('' when none).
    """
    active = [F.when(PT.criterion_active_col(c, F.col(c)), F.lit(c)) for c in C.SEARCH_CRITERIA]
    ignored = [
        F.when((F.length(c) > 0) & ~PT.criterion_active_col(c, F.col(c)), F.lit(c)) for c in C.SEARCH_CRITERIA
    ]
    return requests.select(
        "*",
        F.concat_ws(",", *active).alias("active"),
        F.concat_ws(",", *ignored).alias("ignored"),
        PT.request_error_col(F.col("postnummer"), F.col(C.IDENTIFIER)).alias("error"),
        PT.output_format_col(F.col("encoding")).alias("format"),
    )


def _normalised_search(requests: DataFrame) -> DataFrame:
    """Valid requests with their criteria in comparable form and a search key."""
    pn = F.when(PT.postcode_active_col(F.col("postnummer")), F.col("postnummer").try_cast("int"))
    ident = F.when(PT.identifier_active_col(F.col(C.IDENTIFIER)), F.col(C.IDENTIFIER).try_cast("bigint"))
    cols = [pn.alias("s_pn"), ident.alias("s_id")]
    for c in C.PATTERN_CRITERIA:
        cols.append(F.when(PT.pattern_active_col(F.col(c)), ascii_lower(c)).alias(f"s_{c}"))
    s = requests.select("request_id", *cols)
    crit = [f"s_{c}" for c in ("pn", "id") + C.PATTERN_CRITERIA]
    return s.withColumn("search", F.to_json(F.struct(*crit)))


def _grams(text: Column, q: int) -> Column:
    """Distinct substrings of length ``q`` of a text (empty array when shorter)."""
    return F.array_distinct(
        F.when(
            F.length(text) >= q,
            F.transform(F.sequence(F.lit(1), F.length(text) - (q - 1)), lambda i: F.substring(text, i, q)),
        ).otherwise(F.array().cast("array<string>"))
    )


def _pattern_keys(c: str) -> Column:
    """Candidate index keys of one pattern criterion of a search."""
    p = F.col(f"s_{c}")
    runs = F.filter(F.split(p, "[%_]"), lambda r: F.length(r) > 0)
    longest = F.aggregate(runs, F.lit(0), lambda a, r: F.greatest(a, F.length(r)))

    def keyed(tag: str, q: int) -> Column:
        grams = F.flatten(F.transform(runs, lambda r: _grams(r, q)))
        return F.transform(grams, _tagged(tag, c))

    no_wild = ~p.contains("%") & ~p.contains("_")
    wild_len = F.length(F.regexp_replace(p, "%", ""))
    return (
        F.when(p.isNull(), F.array().cast("array<string>"))
        .when(no_wild, F.array(F.concat(F.lit(f"eq:{c}:"), p)))
        .when(longest >= 3, keyed("g3", 3))
        .when(longest == 2, keyed("g2", 2))
        .when(longest == 1, keyed("g1", 1))
        .when(p.contains("%"), F.array(F.concat(F.lit(f"lge:{c}:"), wild_len.cast("string"))))
        .otherwise(F.array(F.concat(F.lit(f"ln:{c}:"), wild_len.cast("string"))))
    )


def _pattern_exact(c: str) -> Column:
    """True when the pattern's single index key decides the match by itself.

    That holds for a pattern without wildcards (its whole value), for
    ``%abc%`` whose literal is exactly one gram, and for patterns made of
    wildcards only (a length condition).
    """
    p = F.col(f"s_{c}")
    no_wild = ~p.contains("%") & ~p.contains("_")
    one_gram = p.rlike(r"^%+[^%_]{1,3}%+\z")
    only_wild = p.rlike(r"^[%_]+\z")
    return p.isNotNull() & (no_wild | one_gram | only_wild)


def _tagged(tag: str, c: str):
    """A one-argument lambda that prefixes a gram with its family and column."""
    return lambda g: F.concat(F.lit(f"{tag}:{c}:"), g.cast("string"))


def _family(key: str) -> Column:
    return F.regexp_extract(key, r"^(all|id|pn|[a-z0-9]+:[a-z]+)", 1).alias("family")


def _directory_keys(d: DataFrame, families: set[str]) -> Column:
    """All index keys of one directory row, for the ``family:column`` pairs in use."""
    parts = []
    if "all" in families:
        parts.append(F.array(F.lit("all:")))
    if "id" in families:
        parts.append(F.array(F.concat(F.lit("id:"), F.col(C.IDENTIFIER).cast("string"))))
    if "pn" in families:
        parts.append(F.array(F.concat(F.lit("pn:"), F.col("postnummer").cast("string"))))
    for c in C.PATTERN_CRITERIA:
        v = F.col(f"f_{c}")
        if f"eq:{c}" in families:
            parts.append(F.array(F.concat(F.lit(f"eq:{c}:"), v)))
        for tag, q in (("g3", 3), ("g2", 2), ("g1", 1)):
            if f"{tag}:{c}" in families:
                parts.append(F.transform(_grams(v, q), _tagged(tag, c)))
        if f"ln:{c}" in families:
            parts.append(F.array(F.concat(F.lit(f"ln:{c}:"), F.length(v).cast("string"))))
        if f"lge:{c}" in families:
            parts.append(F.transform(F.sequence(F.lit(0), F.length(v)), _tagged("lge", c)))
    if not parts:
        return F.array().cast("array<string>")
    return F.filter(F.flatten(F.array(*[F.coalesce(p, F.array().cast("array<string>")) for p in parts])), lambda k: k.isNotNull())


def _matcher(c: str) -> Column:
    """``(how, text)``: how a search's pattern on one column is compared.

    Wildcards at the ends alone need no pattern matching, which is far slower for a pattern that differs by row.
    """
    p = F.col(f"s_{c}")
    text = F.regexp_replace(p, r"^%+|%+\z", "")
    first, last = p.startswith("%"), p.endswith("%")
    how = F.when(text.contains("%") | text.contains("_"), "like").when(first & last, "holds").when(first, "ends").when(last, "starts").otherwise("is")
    pattern = F.replace(p, F.lit("\\"), F.lit("\\\\"))
    return F.when(p.isNotNull(), F.struct(how.alias("how"), F.when(how == "like", pattern).otherwise(text).alias("text")))


def _verify(patterns: Sequence[str], numbers: bool) -> Column:
    """Every active criterion of the search on these text columns, and on the two numbers, holds for the joined row."""
    conds = [
        F.col("s_pn").isNull() | (F.col("postnummer") == F.col("s_pn")),
        F.col("s_id").isNull() | (F.col(C.IDENTIFIER) == F.col("s_id")),
    ] if numbers else []
    for c in patterns:
        value, how, text = F.col(f"f_{c}"), F.col(f"m_{c}.how"), F.col(f"m_{c}.text")
        met = (
            F.when(how == "is", value == text).when(how == "starts", value.startswith(text)).when(how == "ends", value.endswith(text))
            .when(how == "holds", value.contains(text)).otherwise(F.like(value, text))
        )
        conds.append(how.isNull() | F.coalesce(met, F.lit(False)))
    return reduce(lambda a, b: a & b, conds)


def _matches_under_keys(searches: DataFrame, rows: DataFrame, families: set[str], holds: Column) -> DataFrame:
    """``(search, hits)``: the summed ``n`` of the rows that a search meets under its ``key`` and that match it.

    A row lies under more keys the more searches there are, so up to ``BROADCAST_SEARCHES`` searches go to the rows
    and no row is moved.  More searches than that meet the rows through a shuffle.
    """
    under = rows.select("*", F.explode(_directory_keys(rows, families)).alias("key"))
    if searches.count() <= BROADCAST_SEARCHES:
        searches = F.broadcast(searches)
    else:
        keys = searches.select("key").distinct()
        under = under.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "key", "left_semi")
    return under.join(searches, "key").where(holds).groupBy("search").agg(F.sum("n").alias("hits"))


def search_hits(searches: DataFrame, directory: DataFrame) -> DataFrame:
    """``(search, hits)`` for distinct normalised searches over ``directory``.

    A search with one active criterion whose key decides the match by itself
    (see :func:`_pattern_exact`) takes the key's frequency as its count; the
    others verify every criterion on what lies under their rarest key.  The
    distinct searches with their keys are read several times, so they are
    checkpointed.
    """
    d = spread(directory).select(
        C.IDENTIFIER, "postnummer", *[ascii_lower(c).alias(f"f_{c}") for c in C.PATTERN_CRITERIA]
    )
    empty = F.array().cast("array<string>")
    active = [F.col(f"s_{c}").isNotNull().cast("int") for c in ("pn", "id") + C.PATTERN_CRITERIA]
    n_active = reduce(lambda a, b: a + b, active)
    exact = (n_active == 0) | (
        (n_active == 1)
        & (
            F.col("s_id").isNotNull() | F.col("s_pn").isNotNull()
            | reduce(lambda a, b: a | b, [_pattern_exact(c) for c in C.PATTERN_CRITERIA])
        )
    )
    searches = checkpointed(searches)
    cand = searches.select(
        "search",
        F.flatten(
            F.array(
                F.when(F.col("s_id").isNotNull(), F.array(F.concat(F.lit("id:"), F.col("s_id").cast("string"))))
                .otherwise(empty),
                F.when(F.col("s_pn").isNotNull(), F.array(F.concat(F.lit("pn:"), F.col("s_pn").cast("string"))))
                .otherwise(empty),
                *[_pattern_keys(c) for c in C.PATTERN_CRITERIA],
                # A search without criteria matches every row: the key every row has.
                F.when(n_active == 0, F.array(F.lit("all:"))).otherwise(empty),
            )
        ).alias("keys"),
        exact.alias("exact"),
        F.when(n_active == 1, F.coalesce(*[F.when(F.col(f"s_{c}").isNotNull(), c) for c in C.PATTERN_CRITERIA])).alias("only"),
    )
    cand = checkpointed(cand)
    # Which key families occur, per column, decides which index keys the
    # directory must emit; at most a few dozen tags reach the Spark driver.
    families = {r["family"] for r in cand.select(F.explode("keys").alias("key")).select(_family("key")).distinct().collect()}
    # Keys are counted before they are compared with the wanted ones: every task sends a key once.
    freq = d.select(F.explode(_directory_keys(d, families)).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("freq"))
    ranked = (
        cand.select("search", "exact", "only", F.explode("keys").alias("key"))
        .join(freq, "key", "left")
        .select("search", "exact", "only", "key", F.coalesce("freq", F.lit(0)).alias("freq"))
    )
    chosen = checkpointed(
        ranked.groupBy("search", "exact", "only").agg(F.min_by(F.struct("key", "freq"), F.struct("freq", "key")).alias("c"))
        .select("search", "exact", "only", "c.key", "c.freq")
    )
    hits = chosen.where(F.col("exact")).select("search", F.col("freq").cast("bigint").alias("hits"))
    open_ones = chosen.where(~F.col("exact") & (F.col("freq") > 0))
    to_check = checkpointed(searches.join(open_ones.select("search", "only", "key"), "search").select(
        "search", "only", "key", "s_pn", "s_id", *[_matcher(c).alias(f"m_{c}") for c in C.PATTERN_CRITERIA]))
    used = [(r["only"], r["family"]) for r in open_ones.select("only", _family("key")).distinct().collect()]
    for c in sorted({only for only, _ in used if only}):
        values = d.groupBy(f"f_{c}").agg(F.count(F.lit(1)).alias("n"))
        asked = to_check.where(F.col("only") == c).select("search", "key", f"m_{c}")
        hits = hits.unionByName(_matches_under_keys(asked, values, {f for o, f in used if o == c}, _verify([c], numbers=False)))
    if several := {f for o, f in used if o is None}:
        asked = to_check.where(F.col("only").isNull()).drop("only")
        rows = d.withColumn("n", F.lit(1))
        hits = hits.unionByName(_matches_under_keys(asked, rows, several, _verify(C.PATTERN_CRITERIA, numbers=True)))
    return hits


def replay(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Per logged request: ``outcome`` ('ok'/'error'), ``hits`` and ``format``."""
    classified = classify_requests(requests)
    valid = _normalised_search(classified.where(~F.col("error")))
    searches = valid.drop("request_id").dropDuplicates(["search"])
    hits = search_hits(searches, directory)
    ok = valid.select("request_id", "search").join(hits, "search", "left").select(
        "request_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )
    return classified.select("request_id", "error", "format").join(ok, "request_id", "left").select(
        "request_id",
        F.when(F.col("error"), "error").otherwise("ok").alias("outcome"),
        F.when(F.col("error"), F.lit(None).cast("bigint")).otherwise(F.col("hits")).alias("hits"),
        "format",
    )
