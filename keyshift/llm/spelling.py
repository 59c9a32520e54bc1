"""Groups spelling variants: words that are one letter apart, and the form each goes back to.

Two words differ by one inserted, deleted or replaced letter exactly when their common
prefix and common suffix together reach the longer word's length less one.  Such a pair
keeps at least the first or the second half of the shorter word, so words meet only in
buckets of equal halves.  There, the words' code points stand in padded matrices, and
whole blocks of words are compared with each other at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshift.llm.common import ascii_lower, settled, text_or_empty, with_library

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
# A form must occur this many times as often as the word that goes back to it.
FORM_RATIO = 2
# Words of a bucket that one task compares with as many others; larger buckets are split.
BLOCK = 4096
# Words compared with each other in one step inside a task, and how many words of small
# buckets share such a step.
TILE = 384
SHARED_TILE = 96


def word_counts(documents: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """word and n (occurrences) of the runs of Latin letters in whole texts, A-Z lower-cased.

    A null text has no words.  Shorter or rarer words are left out.
    """
    runs = F.regexp_extract_all(ascii_lower(text_or_empty(F.col(text))), F.lit(LETTERS), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).filter(F.length("word") >= min_length).groupBy(
        "word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _halves(length: Column, word: Column) -> list[Column]:
    """The buckets of a word in pairs whose shorter word has ``length`` letters."""
    half = F.floor(length / 2).cast("int")
    return [F.struct(length.alias("length"), F.lit(side).alias("side"), part.alias("part")) for side, part in (
        ("prefix", F.substring(word, F.lit(1), half)), ("suffix", F.right(word, length - half)))]


def _tiles(words: DataFrame, block: int) -> DataFrame:
    """The words by bucket and tile.  A tile compares the words of one block of a bucket
    (``asks``) with those of another or the same (``answers``)."""
    word, length = F.col("word"), F.length("word")
    buckets = settled(words.select("word", "n", F.explode(F.array(
        *_halves(length, word), *_halves(length - 1, word))).alias("bucket")))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"),
                                          F.min(F.length("word")).alias("least"))
    # Without a word of the shorter length, or with one word only, a bucket has no pairs.
    sizes = sizes.filter("size > 1 and least = bucket.length").select(
        "bucket", F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own"))
    tiles = F.concat(
        F.array(F.struct(F.col("own").alias("row"), F.col("own").alias("column"),
                         F.lit(True).alias("asks"), F.lit(True).alias("answers"))),
        F.transform(others, lambda b: F.struct(F.col("own").alias("row"), b.alias("column"),
                                               F.lit(True).alias("asks"), F.lit(False).alias("answers"))),
        F.transform(others, lambda b: F.struct(b.alias("row"), F.col("own").alias("column"),
                                               F.lit(False).alias("asks"), F.lit(True).alias("answers"))))
    return buckets.join(sizes, "bucket").withColumn("own", own).select(
        "word", "n", "bucket.*", F.inline(tiles))


def _matrix(words: list[str], width: int, from_end: bool) -> np.ndarray:
    """The words' code points, one column a word, padded with zeros."""
    padded = "".join((word[::-1] if from_end else word).ljust(width, "\0") for word in words)
    points = np.frombuffer(padded.encode("utf-32-le"), dtype="<u4").reshape(len(words), width).T
    return np.ascontiguousarray(points, dtype=np.uint8 if points.max() < 256 else np.uint32)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many letters each pair of words has in common from the matrices' start."""
    alive = np.ones((left.shape[1], right.shape[1]), dtype=bool)
    length = np.zeros(alive.shape, dtype=np.uint8 if len(left) < 128 else np.int32)
    # Padding in the left word equals nothing, also not padding in the right one.
    for a, b, letters in zip(left, right, left > 0):
        alive &= a[:, None] == b[None, :]
        alive &= letters[:, None]
        if not alive.any():
            break
        length += alive
    return length


class _Words:
    """Some words of a frame as arrays: their letters, counts and buckets."""

    def __init__(self, frame: pd.DataFrame):
        self.words = frame["word"].to_numpy()
        self.n = frame["n"].to_numpy()
        self.sizes = np.array([len(word) for word in self.words], dtype=np.int32)
        self.shorter = frame["length"].to_numpy()
        self.group = frame["group"].to_numpy()
        self.by_suffix = (frame["side"] == "suffix").to_numpy()

    def part(self, places) -> _Words:
        some = object.__new__(_Words)
        some.__dict__ = {name: values[places] for name, values in self.__dict__.items()}
        return some


def _near(left: _Words, right: _Words) -> np.ndarray:
    """Which pairs are one edit apart and belong to the bucket that they share."""
    width = max(left.sizes.max(), right.sizes.max())
    prefix, suffix = (_common(_matrix(left.words, width, end), _matrix(right.words, width, end))
                      for end in (False, True))
    longer = np.maximum(left.sizes[:, None], right.sizes)
    near = (prefix + suffix >= longer - 1) & (prefix < longer)
    near &= np.abs(left.sizes[:, None] - right.sizes) <= 1
    near &= left.group[:, None] == right.group
    near &= np.minimum(left.sizes[:, None], right.sizes) == left.shorter[:, None]
    # Pairs that share both halves count in the bucket of their prefix.
    return near & ~(left.by_suffix[:, None] & (prefix >= left.shorter[:, None] // 2))


def near_words(frame: pd.DataFrame) -> pd.DataFrame:
    """For words that ask and have near ones among those that answer in their bucket:
    word, n_near, and the most frequent near word with its count (ties: the smallest)."""
    rows = _Words(frame)
    asks = np.flatnonzero(frame["asks"])
    answers = np.flatnonzero(frame["answers"])
    answers = np.array(sorted(answers, key=lambda i: (-rows.n[i], rows.words[i])), dtype=np.int64)
    n_near = np.zeros(len(asks), dtype=np.int64)
    best = np.full(len(asks), -1)
    for start in range(0, len(asks), TILE):
        here = slice(start, start + TILE)
        left = rows.part(asks[here])
        for first in range(0, len(answers), TILE):
            some = answers[first: first + TILE]
            near = _near(left, rows.part(some))
            hits = near.sum(axis=1)
            best[here] = np.where((best[here] < 0) & (hits > 0), some[near.argmax(axis=1)], best[here])
            n_near[here] += hits
    found, best = asks[n_near > 0], best[n_near > 0]
    return pd.DataFrame({"word": rows.words[found], "n_near": n_near[n_near > 0],
                         "form": rows.words[best], "form_n": rows.n[best]})


def _whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by tile, cut between tiles into frames of SHARED_TILE words or one large tile;
    ``group`` numbers the tiles of a frame."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = held[["length", "side", "part", "row", "column"]]
        starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
        # The last tile may go on in the next batch.
        yield from _frames(held, starts)
        held = held.iloc[starts[-1]:].reset_index(drop=True) if len(starts) else None
    if held is not None and len(held):
        yield held.assign(group=0)


def _frames(held: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
    group = np.zeros(len(held), dtype=np.int64)
    group[starts[1:]] = 1
    held = held.assign(group=group.cumsum())
    first = 0
    for end, after in zip(starts[1:], [*starts[2:], None]):
        if after is None or after - first > SHARED_TILE:
            yield held.iloc[first:end]
            first = end


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _whole_tiles(batches):
        yield near_words(frame)


def nearest_forms(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """word, n_near, form and form_n of the words (word, n) that have others one edit away."""
    with_library(words.sparkSession)
    tile = ["length", "side", "part", "row", "column"]
    found = _tiles(words, block).repartition(*tile).sortWithinPartitions(*tile).mapInPandas(
        _compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: the last word reached from each word by its form, that word's form...

    Every step at least doubles the count, so chains are short, and each pass halves them.
    """
    links = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = settled(links.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            return links.select("word", "root")


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO, block: int = BLOCK) -> DataFrame:
    """The words (word, n; each once) with their forms: word, form, root, n, n_near, form_n.

    form is the most frequent word one edit away (ties: the smallest in code-point order),
    if it occurs at least ``ratio`` times as often, else null; form_n is its count.  root
    is where following forms ends, the word itself if it has none.  n_near counts the
    words one edit away.  No words give no rows; other columns are dropped.
    """
    if ratio < 2:
        raise ValueError("a ratio under 2 lets forms go in circles")
    words = settled(words.select("word", "n"))
    near = settled(words.join(nearest_forms(words, block), "word", "left"))
    has_form = F.col("form_n") >= ratio * F.col("n")
    known = near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                        F.when(has_form, F.col("form")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n"))
    roots = _roots(known.filter("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """:func:`spelling_forms` of the words in the documents' whole texts."""
    return spelling_forms(word_counts(documents, text))
