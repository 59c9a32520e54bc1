"""Judge documents by their own text and by the site they come from.

A classifier fitted on labelled documents gives each text its log-odds of
being bad (of low quality or toxic).  It looks at the text's shape and at words
that occur almost only in toxic documents.  The documents' sites (``source``) and
the sections within them (``lang``) then lend it a prior: their average badness,
shrunk toward the level above by as much as sites differ in general (empirical
Bayes), so a site with few documents stays near the overall average.

Labels are read up to MAX_TRAINING documents, chosen by a hash of their id;
site and section averages cover all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import join_small, settled, text_or_empty, with_library
from keyshift.sources.store import read_table

MAX_TRAINING = 20_000
# A telling word occurs in so many labelled documents, of which this share is toxic.
MIN_WORD_DOCUMENTS = 4
MIN_WORD_SHARE = 0.8
MAX_TELLING_WORDS = 2_000
# Log-odds by which a document's site can move its own at most.
MAX_SITE_WEIGHT = 1.0
# Texts that a task describes before it lets go of them.
TEXTS_AT_A_TIME = 500
_LETTERS = re.compile(r"[^\W\d_]+")
_SYMBOLS = re.compile(r"[^\w\s.,;:'\"()-]")


def _words(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def describe(text: str, telling: frozenset[str]) -> list[float]:
    """A text's features: telling words, then its shape."""
    tokens = text.split()
    n, size = max(len(tokens), 1), max(len(text), 1)
    distinct = set(tokens)
    repeated = sum(a == b for a, b in zip(tokens, tokens[1:])) / n
    lines = text.split("\n")
    found = len(telling.intersection(_words(text)))
    return [
        float(found > 0), min(found, 5) / 5, sum(map(str.isupper, tokens)) / n, min(len(_SYMBOLS.findall(text)) / n, 2.0),
        repeated, len(distinct) / n, np.log1p(n) / 10, float(n < 20), min(size / n, 30) / 30,
        sum(map(str.isdigit, tokens)) / n, 1 - len(set(lines)) / len(lines),
        text.count("|") / n,
    ]


class Classifier(NamedTuple):
    """Fitted parameters: ``log_odds`` of a text being bad, whose base rate in training was ``base``."""

    telling: frozenset[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base: float

    def log_odds(self, texts) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(texts), np.log(self.base / (1 - self.base)))
        rows = np.array([describe(t, self.telling) for t in texts]).reshape(len(texts), -1)
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights[1:] + self.weights[0]


def _telling_words(texts: list[str], toxic: np.ndarray) -> frozenset[str]:
    """Words that occur almost only in toxic texts."""
    bad = Counter(word for text, t in zip(texts, toxic) if t for word in set(_words(text)))
    bad = Counter({word: n for word, n in bad.items() if n >= MIN_WORD_SHARE * MIN_WORD_DOCUMENTS})
    all_texts = Counter(word for text in texts for word in bad.keys() & set(_words(text)))
    # One other text is added to each word's count, so that rare words prove little.
    telling = [w for w, n in all_texts.items() if n >= MIN_WORD_DOCUMENTS and bad[w] / (n + 1) >= MIN_WORD_SHARE]
    return frozenset(sorted(telling, key=lambda w: (-bad[w], w))[:MAX_TELLING_WORDS])


def fit(texts: list[str], bad: np.ndarray, toxic: np.ndarray) -> Classifier:
    """Logistic regression on the texts' features.  Without labels of both kinds it gives
    every text the same small log-odds."""
    bad = np.asarray(bad, dtype=float)
    if len(bad) < 2 or bad.min() == bad.max():
        return Classifier(frozenset(), np.empty(0), np.empty(0), np.empty(0), 0.01 if not bad.any() else 0.99)
    telling = _telling_words(texts, toxic)
    rows = np.array([describe(t, telling) for t in texts])
    mean, scale = rows.mean(0), rows.std(0) + 1e-6
    x = np.hstack([np.ones((len(rows), 1)), np.clip((rows - mean) / scale, -8, 8)])
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - bad) + 1e-2 * len(x) ** 0.5 * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * len(x) ** 0.5 * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(telling, mean, scale, weights, float(bad.mean()))


def _fitted(documents: DataFrame, labels: DataFrame) -> Classifier:
    """The classifier for a bounded number of labelled documents."""
    bad = labels.filter("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id").agg(
        F.max(((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("bad"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("int")).alias("toxic"))
    chosen = bad.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        text_or_empty(F.col("text")).alias("text"), "bad", "toxic").toPandas()
    return fit(rows["text"].tolist(), rows["bad"].to_numpy(), rows["toxic"].to_numpy())


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, above: str) -> DataFrame:
    """``groups`` (n, total) with share: their mean badness, shrunk toward the column ``above``.
    The weight of the level above, in documents, is estimated from how much groups differ."""
    mean, excess = F.col("total") / F.col("n"), F.col(above) * (1 - F.col(above))
    spread = groups.filter("n > 1").agg(
        F.sum(F.col("n") * (mean - F.col(above)) ** 2 - excess), F.sum("n"), F.avg(excess)).first()  # three numbers
    between = max((spread[0] or 0.0) / max(spread[1] or 1, 1), 1e-6)
    weight = max((spread[2] or 0.1) / between, 1.0)
    return groups.withColumn("share", (F.col("total") + weight * F.col(above)) / (F.col("n") + weight))


def _scored(documents: DataFrame, labels: DataFrame, site_column: str, section_column: str) -> DataFrame:
    """The documents with _odds and _shift: the log-odds by the text alone, and what the site adds."""
    model = with_library(documents.sparkSession).sparkContext.broadcast(_fitted(documents, labels))

    @F.arrow_udf("double")
    def own(texts: pa.Array) -> pa.Array:
        # Some texts at a time, whose Python strings take far more memory than the column.
        parts = [model.value.log_odds(texts.slice(at, TEXTS_AT_A_TIME).to_pylist())
                 for at in range(0, len(texts), TEXTS_AT_A_TIME)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    site, section = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (site_column, section_column))
    text_odds = own(text_or_empty(F.col("text")))
    sections = settled(documents.select(site.alias("_site"), section.alias("_section"), text_odds.alias("odds")).groupBy(
        "_site", "_section").agg(F.count(F.lit(1)).alias("n"), F.sum(1 / (1 + F.exp(-F.col("odds")))).alias("total")))
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    overall = min(max(overall, 1e-4), 1 - 1e-4)
    sites = _shrunk(sections.groupBy("_site").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn(
        "overall", F.lit(overall)), "overall").select("_site", F.col("share").alias("site_share"))
    levels = _shrunk(settled(join_small(sections, sites, ["_site"], "inner")), "site_share")
    bound = F.lit(MAX_SITE_WEIGHT)
    shift = F.greatest(-bound, F.least(bound, _logit(F.col("share")) - float(np.log(overall / (1 - overall)))))
    prior = levels.select("_site", "_section", shift.alias("_shift"))
    scored = documents.select("*", site.alias("_site"), section.alias("_section"), text_odds.alias("_odds"))
    return join_small(scored, prior, ["_site", "_section"])


def judged(documents: DataFrame, labels: DataFrame, site_column: str = "source", section_column: str = "lang") -> DataFrame:
    """The documents with log_odds (of being bad, by text and site) and rejected.

    Needs doc_id, text and two columns for a document's site and its section there, such as
    host and path, and labels with doc_id, quality and toxic (0 or 1; null says nothing).
    Null texts are empty; null sites and sections form groups of their own.  Columns of
    ``documents`` named like the new ones are replaced.
    """
    odds = F.col("_odds") + F.col("_shift")
    kept = [c for c in documents.columns if c not in ("log_odds", "rejected")]
    return _scored(documents, labels, site_column, section_column).select(
        *kept, odds.alias("log_odds"), (odds > 0).alias("rejected"))


def drop_rejected(documents: DataFrame, labels: DataFrame, site_column: str = "source", section_column: str = "lang") -> DataFrame:
    """The documents that :func:`judged` doesn't reject, with all their own columns."""
    # A plain comparison would make Spark drop null odds before the join, and judge each text twice for it.
    odds = F.coalesce(F.col("_odds") + F.col("_shift"), F.lit(float("inf")))
    return _scored(documents, labels, site_column, section_column).filter(odds <= 0).select(*documents.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-odds of being bad, and whether to reject it."""
    return judged(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select(
        "doc_id", "source", "lang", "log_odds", "rejected")
