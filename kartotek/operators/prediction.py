"""Predict which candidates will not yield a complete address.

The sampled build draws more candidates than it needs because about a
fifth of the lookups fail.  This model estimates each candidate's failure
probability from what is known before the lookup:

* the name: legal-form word (its last word), length, non-ASCII letters,
  mixed case, ``&``;
* the feed: how many rows and how many distinct versions the key has, and
  its other capability flags;
* earlier registry replies for the key: found, not found, failed or never
  asked.

The label is whether the candidate ends up without a clean registry
address.  Logistic regressions (Spark MLlib, trained on the executors) are
cross-fitted: candidates are dealt into folds by a hash of their number, and
each is predicted by a model that has learnt from the other folds only, so no
prediction knows its own candidate's outcome.  Words are hashed to a fixed
number of features, so no vocabulary reaches the Spark driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartotek import config as C
from kartotek.functions.text import has_non_ascii

FOLDS = 3
HASHED_FEATURES = 1 << 12
CATEGORICAL = ("legal_form", "doc_outcome", "invoice", "order")
NUMERIC = ("name_length", "non_ascii", "mixed_case", "ampersand", "feed_rows", "feed_versions")


def candidate_features(candidates: DataFrame, feed_stats: DataFrame, doc_outcomes: DataFrame) -> DataFrame:
    """One feature row per candidate.

    ``candidates``: identifier, name, label; ``feed_stats``: identifier,
    feed_rows, feed_versions, invoice, order; ``doc_outcomes``: identifier,
    doc_outcome.
    """
    name = F.coalesce(F.col(C.NAME), F.lit(""))
    words = F.split(F.upper(F.trim(name)), r"\s+")

    def category(c: F.Column) -> F.Column:
        # Categories must be non-empty text; missing and empty values get their own names.
        return F.when(c.isNull(), "null").when(c == "", "empty").otherwise(c)

    return (
        candidates.join(feed_stats, C.IDENTIFIER, "left")
        .join(doc_outcomes, C.IDENTIFIER, "left")
        .select(
            C.IDENTIFIER,
            C.NAME,
            "label",
            category(F.element_at(words, -1)).alias("legal_form"),
            F.coalesce("doc_outcome", F.lit("never_asked")).alias("doc_outcome"),
            category(F.col("invoice")).alias("invoice"),
            category(F.col("order")).alias("order"),
            F.length(name).cast("double").alias("name_length"),
            has_non_ascii(name).cast("double").alias("non_ascii"),
            (name != F.upper(name)).cast("double").alias("mixed_case"),
            name.contains("&").cast("double").alias("ampersand"),
            F.coalesce("feed_rows", F.lit(0)).cast("double").alias("feed_rows"),
            F.coalesce("feed_versions", F.lit(0)).cast("double").alias("feed_versions"),
            F.pmod(F.xxhash64(C.IDENTIFIER), F.lit(FOLDS)).cast("int").alias("fold"),
        )
    )


def cross_fitted(features: DataFrame) -> DataFrame:
    """``(identifier, name, fold, actual_fail, p_fail, predicted_fail)`` for every row of stored ``features``.

    A row whose fold is the only one with rows has nothing to be learnt from; its chance is even.
    """
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, *NUMERIC], outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    hashed = hasher.transform(features)
    rows = dict(features.groupBy("fold").count().collect())
    scored = []
    for fold in range(FOLDS):
        own = hashed.where(F.col("fold") == fold)
        if sum(rows.values()) > rows.get(fold, 0):
            own = model.fit(hashed.where(F.col("fold") != fold)).transform(own)
            scored.append(own.withColumn("p_fail", F.get(vector_to_array("probability"), F.lit(1))))
        else:
            scored.append(own.withColumn("p_fail", F.lit(0.5)))
    found = scored[0].select(*features.columns, "p_fail")
    for more in scored[1:]:
        found = found.unionByName(more.select(*features.columns, "p_fail"))
    # Where no candidate ever failed, a model knows no chance of it.
    p_fail = F.coalesce("p_fail", F.lit(0.0))
    return found.select(
        C.IDENTIFIER, C.NAME, "fold", (F.col("label") == 1).alias("actual_fail"), p_fail.alias("p_fail"), (p_fail > 0.5).alias("predicted_fail"))


def reach_probability(draws: int, target: int, chance: float) -> float:
    """The probability that at least ``target`` of so many independent draws succeed."""
    if target <= 0 or chance >= 1:
        return float(draws >= target)
    if draws < target or chance <= 0:
        return 0.0
    # From no success to one less than the target, each term follows from the one before.
    k = np.arange(1, target)
    steps = np.log(draws - k + 1) - np.log(k) + np.log(chance) - np.log1p(-chance)
    logs = draws * np.log1p(-chance) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(1 - np.exp(logs).sum())


def sample_size(target: int, confidence: float, chance: float | None, most: int) -> int | None:
    """The smallest sample that reaches ``target`` successes with this confidence; None if ``most`` is too small.

    More draws never reach it less often, so the size is found by halving.
    """
    if chance is None or reach_probability(most, target, chance) < confidence:
        return None
    low, high = max(0, target), most
    while low < high:
        middle = (low + high) // 2
        if reach_probability(middle, target, chance) >= confidence:
            high = middle
        else:
            low = middle + 1
    return low
