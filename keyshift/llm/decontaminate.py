"""Find benchmark passages in a corpus by winnowed fingerprints.

Both sides are cut into words.  Every run of ``window`` words is represented
by the smallest hash among its k-grams (winnowing), so two texts that share
a run of ``window`` words always share a fingerprint, while only about one
word in four yields one.  Joining the corpus fingerprints with those of the
benchmark finds the documents worth a closer look.  In these, each k-gram hit
is extended to the benchmark window around it and compared word by word, so
the result is exact.

Benchmark items shorter than a window are matched whole: their length gets
its own, shorter winnowing window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import BROADCAST_ROWS, ascii_lower, let, settled, sha256_of, text_or_empty
from keyshift.sources.store import read_table

# Consecutive words that make a benchmark passage.
WINDOW_WORDS = 10
# What lies between words: ASCII controls, spaces and punctuation.
BETWEEN_WORDS = r"[^\p{Alnum}\P{ASCII}]+"


def words_of(text: Column) -> Column:
    """The words of a text, in order and as written; null has none."""
    return F.array_remove(F.split(text_or_empty(text), BETWEEN_WORDS), "")


def _folded(text: Column) -> Column:
    """The text in lower case, for hashing only: texts equal but for the case of
    A-Z fold alike.  Final sigma depends on its neighbours, so both forms become one."""
    return F.replace(F.lower(text_or_empty(text)), F.lit("\u03c2"), F.lit("\u03c3"))


def _over_runs(values: Column, n: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` folded over every run of ``n`` neighbours, by doubling.  The last
    ``n - 1`` results cover what is left of the array."""
    def step(by: int) -> Callable[[Column], Column]:
        return lambda v: F.zip_with(v, F.slice(v, by + 1, F.size(v)), lambda a, b: combine(a, b))

    width = 1
    while width < n:
        by = min(width, n - width)
        values = let(values, step(by))
        width += by
    return values


def _gram_words(length: int) -> int:
    """Words in a k-gram where runs of ``length`` words are to be found."""
    return max(1, round(0.4 * length))


def _grams(words: Column, length: int) -> Column:
    """A hash of the k-gram at every position; for at least ``length`` words."""
    k = _gram_words(length)
    return let(_over_runs(F.transform(words, lambda w: F.xxhash64(w)), k, F.xxhash64),
               lambda v: F.slice(v, 1, F.greatest(F.size(v) - k + 1, F.lit(0))))


def fingerprints(words: Column, length: int) -> Column:
    """The smallest k-gram hash of every run of ``length`` words, repeats removed.
    Fewer than ``length`` words give none."""
    minima = F.array_distinct(_over_runs(_grams(words, length), length - _gram_words(length) + 1, F.least))
    return F.when(F.size(words) >= length, minima).otherwise(F.array().cast("array<bigint>"))


def _item_windows(benchmark: DataFrame, window: int) -> tuple[DataFrame, list[int]]:
    """One row per item and window: item, n (words), passage (the words), gram (the
    window's fingerprint) and at (the position of its k-gram in the window).  With
    them, the numbers of words that occur: at most ``window`` values."""
    items = benchmark.select(
        F.col("item_id").alias("item"), words_of(F.col("text")).alias("words"),
        words_of(_folded(F.col("text"))).alias("folded"),
    ).withColumn("n", F.least(F.size("words"), F.lit(window))).filter("n > 0")
    cut = items.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1))).select(
        "item", "n", F.transform(F.slice("words", F.col("start"), F.col("n")), ascii_lower).alias("passage"),
        F.slice("folded", F.col("start"), F.col("n")).alias("folded")).distinct()
    lengths = sorted(r["n"] for r in items.select("n").distinct().collect())
    grams = F.array().cast("array<bigint>")
    for n in lengths:
        grams = F.when(F.col("n") == n, _grams(F.col("folded"), n)).otherwise(grams)
    return settled(cut.withColumn("grams", grams).withColumn("gram", F.array_min("grams")).select(
        "item", "n", "passage", "gram", (F.array_position("grams", F.col("gram")) - 1).cast("int").alias("at"))), lengths


def _screened(documents: DataFrame, passages: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per document and text: doc_id, text_hash, n_words, n_rows (how often the
    document occurs) and suspect (it shares a fingerprint with a passage)."""
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                            words_of(_folded(F.col("text"))).alias("words"))
    # The first element stands for the document itself, so those without a match stay.
    marks = F.concat(F.array("text_hash"), *[fingerprints(F.col("words"), n) for n in lengths])
    # The words end here: exploding would copy them to every row.  The outer form of
    # explode keeps Spark from computing the array a second time to filter out empty ones.
    rows = docs.select("doc_id", "text_hash", F.size("words").alias("n_words"), marks.alias("marks")).select(
        "doc_id", "text_hash", "n_words", F.posexplode_outer("marks").alias("nth", "gram"))
    known = passages.select("gram", F.lit(True).alias("known")).distinct()
    known = F.broadcast(known) if known.count() <= BROADCAST_ROWS else known
    matched = rows.join(known, "gram", "left").filter("nth = 0 or known")
    return matched.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sum((F.col("nth") == 0).cast("int")).cast("int").alias("n_rows"),
        F.max(F.col("nth") > 0).alias("suspect"))


def _same_document(documents: DataFrame, keys: DataFrame) -> Column:
    return documents["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(documents["text"]) == keys["_hash"])


def _keys(found: DataFrame) -> DataFrame:
    keys = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _extended(documents: DataFrame, passages: DataFrame, lengths: list[int]) -> DataFrame:
    """Every occurrence of a passage in the documents: doc_id, text_hash, start and end
    (word positions, end exclusive) and item."""
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"),
                            words_of(_folded(F.col("text"))).alias("folded"))
    small = passages.count() <= BROADCAST_ROWS
    found = []
    for n in lengths:
        side = passages.filter(F.col("n") == n).drop("n")
        # With each k-gram go the words that any window around it can hold.
        around = let(F.col("words"), lambda words: F.transform(
            _grams(F.col("folded"), n), lambda gram, i: F.struct(
                gram.alias("gram"), i.alias("position"), F.greatest(i - n, F.lit(0)).alias("from"),
                F.slice(words, F.greatest(i - n, F.lit(0)) + 1, F.lit(2 * n)).alias("words"))))
        context = docs.filter(F.size("words") >= n).select("doc_id", "text_hash", around.alias("around")).select(
            "doc_id", "text_hash", F.explode_outer("around").alias("k")).select("doc_id", "text_hash", "k.*")
        start = F.col("position") - F.col("at")
        same = F.transform(F.slice("words", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.lit(n)),
                           ascii_lower) == F.col("passage")
        found.append(context.join(F.broadcast(side) if small else side, "gram").filter((start >= 0) & same).select(
            "doc_id", "text_hash", start.alias("start"), (start + n).alias("end"), "item"))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    return hits.distinct()


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the (start, end) spans."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        F.array_sort(spans), zero,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a benchmark
    window) and item_ids (sorted as strings; items without an id are not listed).

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Null and empty texts have no words and match nothing.
    Repeated rows keep their number.
    """
    passages, lengths = _item_windows(benchmark, window)
    screened = settled(_screened(documents, passages, lengths))
    docs = screened.withColumn("_copy", F.explode(F.sequence(F.lit(1), "n_rows")))
    none = F.array().cast("array<string>")
    if not lengths:
        return docs.select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), none.alias("item_ids"))
    suspects = documents.join(keys := _keys(screened.filter("suspect")), _same_document(documents, keys), "left_semi")
    hits = _extended(suspects, passages, lengths).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    ).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), _covered(F.col("spans")).alias("hit"), "items")
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")),
                     "left").select(
        "doc_id", "n_words", F.coalesce("hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("item_ids"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    passages, lengths = _item_windows(benchmark, window)
    if not lengths:
        return documents
    suspects = _keys(settled(_screened(documents, passages, lengths)).filter("suspect"))
    suspected = documents.join(suspects, _same_document(documents, suspects), "left_semi")
    hits = _keys(settled(_extended(suspected, passages, lengths)))
    return documents.join(hits, _same_document(documents, hits), "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's share of benchmark text and the items it contains."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        sha256_of(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
