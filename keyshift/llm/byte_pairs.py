"""Byte-pair encoding and decoding with a given vocabulary.

A text is cut into words, each word into bytes, and neighbouring symbols are
merged in the order of the vocabulary's merge list.  The ranks of all
neighbouring pairs are the leaves of a segment tree whose nodes keep the
smallest (rank, position), so the root names the next merge and each merge
updates three leaves: a word of n bytes costs n log n, however long it is.
The trees of many short words are kept side by side in arrays, which merge one pair
of each word at a time; each distinct word is merged once while a worker remembers it.

The vocabulary file (JSON of the tokenizers library, byte-level BPE) is read
once by the driver and sent to the executors; its size does not depend on the data.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import sha256_of, text_or_empty, with_library
from keyshift.sources.store import read_table

VOCABULARY = "byte_bpe_50k.json"
# How the byte-level scheme cuts a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters that the faster pattern of ``_plain_words`` does not know.
BEYOND_PLAIN = re.compile("[\U00010000-\U0010FFFF]")
# Words whose ids a worker learns before it forgets those that no longer occur.
REMEMBERED_WORDS = 100_000
# Words of texts that are encoded together, new words whose trees are held side by side,
# and bytes from which a word has a tree of its own.
BATCH_WORDS, TREES, LONG_WORD = 200_000, 5_000, 64
# Ids after which a task hands on the rows it has encoded.
BATCH_IDS = 1_000_000
_NONE = 1 << 62


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself where
    printable, else the next unused one from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@lru_cache(maxsize=1)
def _plain_words() -> re.Pattern:
    """WORDS for texts of characters below U+10000, with the kinds of characters spelt out:
    the standard library then cuts twice as fast."""
    plain = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    space, letter, number = ("".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(kind, plain))
                             for kind in (r"\s", r"\p{L}", r"\p{N}"))
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def _words(text: str) -> list[str]:
    """The text cut by WORDS."""
    return (WORDS if BEYOND_PLAIN.search(text) else _plain_words()).findall(text)


class BytePairs:
    """A vocabulary: ``encode`` gives a text's ids, ``decode`` the text of ids, ``tokens``
    the bytes of each id."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], _byte_letters()
        self._byte_ids = [ids[letter] for letter in letters]
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[ids[left], ids[right]] = (rank, ids[left + right])
        # The same merges by (left << 32 | right), ascending, for many pairs at a time.
        ordered = sorted((left << 32 | right, rank) for (left, right), (rank, _) in self._merges.items())
        self._pairs, self._ranks = np.array([*ordered, (_NONE, 0)], np.int64).T.copy()
        self._results = np.zeros(len(spec["model"]["merges"]), np.int64)
        for rank, result in self._merges.values():
            self._results[rank] = result
        of_letter = {letter: b for b, letter in enumerate(letters)}
        self.tokens = {i: bytes(of_letter[c] for c in token) for token, i in ids.items()}
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: token.encode() for token, i in self._added.items()}
        self._added_pattern = regex.compile("|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))) \
            if self._added else None
        # The ids of words met so far, four bytes each.
        self._known = {content: np.int32(i).tobytes() for content, i in self._added.items()}
        self._older: dict[str, bytes] = {}

    def _long_word(self, word: bytes) -> bytes:
        """The ids of a word of two bytes or more."""
        symbols = [self._byte_ids[b] for b in word]
        n = len(symbols)
        merges, leaves = self._merges, 1 << (n - 1).bit_length()
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        tree = [_NONE] * (2 * leaves)

        def key(i: int, j: int) -> int:
            found = merges.get((symbols[i], symbols[j]))
            return _NONE if found is None else found[0] << 32 | i

        def put(i: int, value: int) -> None:
            node = leaves + i
            tree[node] = value
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                least = left if left < right else right
                if tree[node] == least:
                    return
                tree[node] = least

        for i in range(n - 1):
            tree[leaves + i] = key(i, i + 1)
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NONE:
            i = tree[1] & 0xFFFFFFFF
            j = after[i]
            symbols[i] = merges[symbols[i], symbols[j]][1]
            symbols[j] = -1
            after[i] = following = after[j]
            put(j, _NONE)
            if following >= 0:
                before[following] = i
                put(i, key(i, following))
            else:
                put(i, _NONE)
            if before[i] >= 0:
                put(before[i], key(before[i], i))
        return np.array([s for s in symbols if s >= 0], np.int32).tobytes()

    def _short_words(self, words: list[bytes], leaves: int) -> Iterator[bytes]:
        """The ids of words of fewer than ``leaves`` bytes, a power of two.  The last place
        of each row stays without a symbol and stands before the first and after the last."""
        rows, places = np.arange(len(words)), np.arange(leaves)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.full((len(words), leaves), -1, np.int64)
        symbols[places < sizes[:, None]] = np.array(self._byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.r_[places[1:], leaves - 1], (len(words), 1))
        before = np.tile(np.r_[leaves - 1, places[:-1]], (len(words), 1))

        def keys(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
            pair = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
            at = np.searchsorted(self._pairs, pair)
            return np.where(self._pairs[at] == pair, self._ranks[at] << 32 | place, _NONE)

        tree = np.full((len(words), 2 * leaves), _NONE)
        tree[:, leaves:-1] = keys(symbols[:, :-1], symbols[:, 1:], places[:-1])
        width = leaves
        while width > 1:
            tree[:, width // 2:width] = np.minimum(tree[:, width:2 * width:2], tree[:, width + 1:2 * width:2])
            width //= 2
        while len(rows := rows[tree[rows, 1] != _NONE]):
            root = tree[rows, 1]
            i = root & 0xFFFFFFFF
            j = after[rows, i]
            following, previous = after[rows, j], before[rows, i]
            symbols[rows, i] = merged = self._results[root >> 32]
            symbols[rows, j] = -1
            after[rows, i], before[rows, following] = following, i
            node = leaves + np.stack([j, i, previous])
            tree[rows, node[0]] = _NONE
            tree[rows, node[1]] = keys(merged, symbols[rows, following], i)
            tree[rows, node[2]] = keys(symbols[rows, previous], merged, previous)
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        left = symbols >= 0
        ids = symbols[left].astype(np.int32).tobytes()
        return (ids[start:end] for start, end in pairwise([0, *(4 * np.cumsum(left.sum(1))).tolist()]))

    def _learn(self, words: Iterable[str]) -> None:
        by_leaves: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode("utf-8", "replace")
            if len(raw) < LONG_WORD:
                by_leaves.setdefault(1 << len(raw).bit_length(), []).append((word, raw))
            else:
                self._known[word] = self._long_word(raw)
        for leaves, group in by_leaves.items():
            for part in batched(group, TREES):
                self._known.update(zip((w for w, _ in part), self._short_words([raw for _, raw in part], leaves)))

    def _cut(self, text: str) -> list[str]:
        """The text's words; strings of added tokens are words of their own."""
        if self._added_pattern is None:
            return _words(text)
        words, at = [], 0
        for found in self._added_pattern.finditer(text):
            words += [*_words(text[at:found.start()]), found[0]]
            at = found.end()
        return words + _words(text[at:])

    def _remember(self, texts: list[list[str]]) -> set[str]:
        """Make sure that the ids of the texts' words are known; returns words not met before.

        When too many words are known they become the older ones, of which those that occur
        again are taken over.  So frequent words stay known and rare ones go.
        """
        words = set().union(*texts)
        if len(self._known) > REMEMBERED_WORDS:
            self._known, self._older = {content: np.int32(i).tobytes() for content, i in self._added.items()}, self._known
        new = words.difference(self._known)
        again = new.intersection(self._older)
        self._known.update(zip(again, map(self._older.__getitem__, again)))
        new -= again
        self._learn(new)
        return new

    def _encode_cut(self, texts: list[list[str]]) -> list[np.ndarray]:
        new = self._remember(texts)
        known = self._known
        ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in texts]
        for word in new:
            if len(word) >= LONG_WORD:
                del known[word]
        return ids

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text; strings of added tokens become their own id."""
        held, size = [], 0
        for text in texts:
            held.append(self._cut(text))
            size += len(held[-1])
            if size >= BATCH_WORDS:
                yield from self._encode_cut(held)
                held, size = [], 0
        yield from self._encode_cut(held)

    def encode(self, text: str) -> list[int]:
        """The ids of one text."""
        return next(self.encode_all([text])).tolist()

    def decode(self, ids) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def loaded_pairs(vocabulary: str) -> BytePairs:
    return BytePairs(vocabulary)


def _vocabulary(spark: SparkSession, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return with_library(spark).sparkContext.broadcast(file.read())


def encode(documents: DataFrame, path: str | None = None, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """The documents with a column ``ids`` (replaced if there is one) of their text's
    token ids.  A null text counts as empty and has none.

    With ``decoded``, a column of that name has the text that :func:`decode` makes of the
    ids, so that encoding can be checked without encoding twice.  Tasks hand rows on a few
    at a time: ids take more memory than their texts.
    """
    vocabulary = _vocabulary(documents.sparkSession, path)
    rows, source = documents, text
    if text in (ids, decoded) or dict(documents.dtypes).get(text) != "string":
        rows, source = documents.withColumn("_source", F.col(text).cast("string")), "_source"
    rows = rows.withColumn(ids, F.lit(None).cast("array<int>"))
    if decoded:
        rows = rows.withColumn(decoded, F.lit(None).cast("string"))
    schema, at = rows.drop("_source").schema, rows.columns.index(source)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = loaded_pairs(vocabulary.value)
        for batch in batches:
            texts, start, held, size = batch.column(at), 0, [], 0
            for n, found in enumerate(pairs.encode_all(value.as_py() or "" for value in texts), 1):
                held.append(found)
                size += len(found)
                if size >= BATCH_IDS or n == len(texts):
                    part = batch.slice(start, len(held))
                    ends = np.cumsum([0, *map(len, held)], dtype=np.int32)
                    new = {ids: pa.ListArray.from_arrays(ends, np.concatenate(held))}
                    if decoded:
                        new[decoded] = pa.array(map(pairs.decode, held), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [new.get(name, part.column(i)) for i, name in enumerate(schema.names)], schema.names)
                    start, held, size = n, [], 0

    return rows.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, path: str | None = None, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows with a column ``text`` (replaced if there is one) decoded from ``ids``;
    null ids give the empty text."""
    vocabulary = _vocabulary(encoded.sparkSession, path)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        pairs = loaded_pairs(vocabulary.value)
        return pd.Series([pairs.decode(r.tolist()) if r is not None else "" for r in rows], dtype=object)

    return encoded.withColumn(text, decoded(F.col(ids)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode(read_table(spark, root, "documents").select("doc_id", "text"), decoded="text").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        sha256_of(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256_of(F.col("text")).alias("decoded_sha256"))
