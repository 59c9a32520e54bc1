"""Group near copies of documents by Order MinHash and banded alignment.

A document's k-mers are runs of five words, each labelled with how often it
has occurred before.  A sketch takes, for several random orders, the two
smallest k-mers and keeps them in text order, so that two documents share a
sketch when they are similar in content and in sequence.  Documents that share
one are candidates.

Tasks hold the k-mers of whole groups of candidates.  Estimates from small signatures and
then the exact number of k-mers in common, whatever their order, rule out most pairs.  The
others are aligned k-mer by k-mer within a band, unless both are connected already, and
only links that connect something new leave the task.  The similarity is the share of
aligned k-mers among all k-mers of both.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import BROADCAST_ROWS, join_small, settled, text_or_empty, with_library
from keyshift.llm.grouping import compare_groups, components, shared_keys
from keyshift.sources.store import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Sketches per document; at a similarity of 0.8 about two in three agree.
SKETCHES = 12
# Signature slots for estimates, whose standard error at 0.8 is then 0.025.
SLOTS = 256
# Estimates below this are no candidates: six standard errors under the threshold.
MIN_ESTIMATE = 0.65
# Rows that a task gathers: they carry whole k-mer sequences.
TASK_ROWS = 4_000
# K-mers with more places than this in a text are looked up by a mask when texts are aligned.
MANY_PLACES = 32
# Words whose hashes a Python worker remembers.
REMEMBERED_WORDS = 200_000


class _WordHashes(dict):
    """Remembers words' hashes, and starts afresh when it holds too many."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = digest = xxhash.xxh64_intdigest(word)
        return digest


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's runs of five lower-cased words, in order; of all its words if fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = _word_hashes()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(1, len(hashes) - SHINGLE_WORDS + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(hashes))):
        out = _mixed(out * np.uint64(31) + hashes[i:i + n])
    return out


def labelled(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k-mers, each labelled with its number of earlier occurrences, in text order and sorted."""
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    repeats = np.r_[False, ranked[1:] == ranked[:-1]]
    if repeats.any():
        index = np.arange(len(ranked))
        earlier = np.empty(len(ranked), np.uint64)
        earlier[order] = index - np.maximum.accumulate(np.where(repeats, 0, index))
        # First occurrences keep their hash, as in texts without repeats.
        kmers = np.where(earlier > 0, _mixed(kmers + earlier * np.uint64(0x9E3779B97F4A7C15)), kmers)
        ranked = np.sort(kmers)
    return kmers, ranked


def sketch(kmers: np.ndarray) -> np.ndarray:
    """The Order MinHash sketches of a sequence of k-mers."""
    kmers, _ = labelled(kmers)
    keys = []
    for seed in _mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)):
        values = (kmers ^ seed) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        pair = np.sort(np.argpartition(values, 1)[:2]) if len(values) > 2 else np.arange(len(values))
        keys.append(xxhash.xxh64_intdigest(kmers[pair].tobytes(), int(seed) & 0xFFFFFFFF))
    return np.array(keys, np.uint64).view(np.int64)


def signature(ranked: np.ndarray) -> np.ndarray:
    """One slot per range of hashes: the smallest of the sorted k-mers in it, or 0."""
    first = np.searchsorted(ranked, np.arange(SLOTS, dtype=np.uint64) << np.uint64(56))
    last = np.r_[first[1:], len(ranked)]
    held = np.append(ranked, np.uint64(0))[np.minimum(first, len(ranked))]
    return np.where(first < last, (held & np.uint64(0xFFFF)) | np.uint64(1), np.uint64(0)).astype(np.uint16)


def _candidates(signatures: np.ndarray, first: np.ndarray | None) -> np.ndarray:
    """Which members may be near copies by their signatures, of those that are to meet."""
    used = (signatures > 0).astype(np.float32)
    counts = used.sum(1)
    alike = np.zeros((len(signatures),) * 2, bool)
    for i, own in enumerate(signatures):
        # Used slots are odd, so 2 equals none.
        same = np.packbits(signatures[:i] == np.where(own > 0, own, np.uint16(2)), axis=1)
        either = counts[:i] + counts[i] - used[:i] @ used[i]
        alike[i, :i] = np.bitwise_count(same).sum(1) >= MIN_ESTIMATE * either
    return alike if first is None else alike & (first[:, None] != first)


def joining_links(group: pd.DataFrame, first: np.ndarray | None) -> pd.DataFrame:
    """Near copies among a group's members (node and kmers, 32 bits each): links that each
    join two components, so fewer than there are members."""
    nodes = group["node"].to_numpy()
    kmers = [_mixed(np.asarray(k, np.int32).view(np.uint32).astype(np.uint64)) for k in group["kmers"]]
    sets, sizes = [labelled(k)[1] for k in kmers], np.array([len(k) for k in kmers])
    alike = _candidates(np.stack([signature(s) for s in sets]), first)
    places, links = np.arange(len(nodes)), []
    for i in np.flatnonzero(alike.any(axis=1)):
        others = np.flatnonzero(alike[i] & (places != places[i]))
        if not len(others):
            continue
        # K-mers in common whatever their order: never fewer than those that align.
        joined = np.concatenate([sets[j] for j in others])
        at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
        common = np.add.reduceat(sets[i][at] == joined, np.r_[0, np.cumsum(sizes[others])[:-1]], dtype=np.int64)
        share = common / (sizes[i] + sizes[others] - common)
        for j in others[np.argsort(-share, kind="stable")][:np.count_nonzero(share >= MIN_SIMILARITY)]:
            if places[i] != places[j] and aligned_similarity(kmers[i], kmers[j]) >= MIN_SIMILARITY:
                places[places == places[j]] = places[i]
                links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = MIN_SIMILARITY) -> float:
    """Aligned k-mers as a share of all k-mers of both sequences.  K-mers align within a
    band just wide enough for pairs at ``threshold``; below it the result may be too small."""
    total, short = len(a) + len(b), min(len(a), len(b))
    if short < threshold * max(len(a), len(b)):
        return short / max(len(a), len(b), 1) * 0.999
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    differs = np.flatnonzero(a[::-1][:short - head] != b[::-1][:short - head])
    tail = int(differs[0]) if len(differs) else short - head
    a, b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    # Aligned pairs at the threshold leave this many k-mers of one side unaligned.
    band = int(total * (1 - threshold) / (1 + threshold)) + 1
    places: dict[int, list[int]] = {}
    for i, kmer in enumerate(a):
        places.setdefault(kmer, []).append(i)
    # Only k-mers with many places get a mask as long as the text.
    masks = {kmer: sum(1 << i for i in at) for kmer, at in places.items() if len(at) > MANY_PLACES}
    # Longest common subsequence with one bit per k-mer of ``a``: a zero marks an aligned one.
    full = (1 << len(a)) - 1
    row, width = full, (1 << 2 * band + 1) - 1
    for j, kmer in enumerate(b):
        if kmer in masks:
            match = masks[kmer] & (width << j - band if j >= band else width >> band - j)
        else:
            match = sum(1 << i for i in places.get(kmer, ()) if abs(i - j) <= band)
        if match:
            hit = row & match
            row = (row + hit | row - hit) & full
    common = head + tail + len(a) - row.bit_count()
    return common / max(total - common, 1)


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, content (a hash of its words; null without
    any) and class_id, the smallest doc_id among its near copies.

    Documents with the same words, whatever their case and spacing, are copies.  Null and
    empty texts are in no one's class but their own.  Needs doc_id and text and ignores
    other columns.  Rows without a doc_id belong to a class but never name it.
    """
    with_library(documents.sparkSession)

    # Texts become Python strings one by one: a whole batch of them would take far more memory.
    @F.arrow_udf("content bigint, keys array<bigint>")
    def sketched(texts: pa.Array) -> pa.Array:
        contents, keys = [], []
        for text in texts:
            kmers = shingles(text.as_py())
            contents.append(xxhash.xxh64_intdigest(kmers.tobytes()) >> 1 if len(kmers) else None)
            keys.append(sketch(kmers) if len(kmers) else None)
        return pa.StructArray.from_arrays([pa.array(contents, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                                          ["content", "keys"])

    @F.arrow_udf("array<int>")
    def sequence(texts: pa.Array) -> pa.Array:
        return pa.array([(shingles(t.as_py()) >> np.uint64(32)).astype(np.uint32).view(np.int32) for t in texts],
                        pa.list_(pa.int32()))

    docs = settled(documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sketched(text_or_empty(F.col("text"))).alias("s"),
    ).select("doc_id", "text_hash", "s.*"))
    contents = settled(docs.filter("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("source"),
        F.first("keys").alias("keys")))
    keyed = contents.select(F.col("content").alias("node"), F.explode("keys").alias("key"))
    members = settled(shared_keys(keyed, "key", "node"))
    # Of groups with the same members one is enough.
    groups = members.groupBy("key").agg(F.first("n").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).groupBy(
        "n", "who").agg(F.min("key").alias("key")).select("key")
    members = settled(join_small(members, groups, ["key"], "inner"))

    # Texts are read again for their members only, one per content.
    sources = settled(members.select(F.col("node").alias("content")).distinct().join(
        contents.select("content", "source"), "content").select("content", "source.*"))
    near = F.broadcast(sources) if sources.count() <= BROADCAST_ROWS else sources
    texts = settled(documents.join(near, documents["doc_id"].eqNullSafe(near["doc_id"])
                                   & (F.xxhash64(documents["text"]) == near["text_hash"])).select(
        near["content"].alias("node"), sequence(documents["text"]).alias("kmers")).dropDuplicates(["node"]))
    links = settled(compare_groups(members, "key", "node", "a bigint, b bigint", joining_links, task_rows=TASK_ROWS,
                                   details=texts))
    groups = settled(components(links))

    groups = groups.withColumnRenamed("node", "content")
    named = contents.select("content", "first_id").join(groups, "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    classes = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    of_content = join_small(named, classes, ["component"], "inner").select("content", "class_id")
    return join_small(docs.select("doc_id", "text_hash", "content"), of_content, ["content"]).select(
        "doc_id", "text_hash", "content", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns.
    Texts without words all stay.  Of rows that share that doc_id and text one stays."""
    winners = near_copy_classes(documents).filter(
        F.col("content").isNull() | F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_id", "content").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("w"), F.count(F.lit(1)).alias("n"))
    winners = settled(winners.select(
        F.col("w.doc_id").alias("_id"), F.col("w.text_hash").alias("_hash"),
        (F.col("content").isNotNull() & (F.col("n") > 1)).alias("_repeated")).distinct())
    known = F.broadcast(winners) if winners.count() <= BROADCAST_ROWS else winners
    kept = documents.join(known, documents["doc_id"].eqNullSafe(known["_id"])
                          & (F.xxhash64(documents["text"]) == known["_hash"]))
    once = kept.filter(~F.col("_repeated")).select(*documents.columns)
    if winners.filter("_repeated").isEmpty():
        return once
    return once.unionByName(kept.filter("_repeated").dropDuplicates(["_id", "_hash"]).select(*documents.columns))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies, and whether it is the one to keep."""
    return near_copy_classes(read_table(spark, root, "documents")).select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
