"""Score texts with a small causal attention model, beside a word-count baseline.

The model reads subword ids.  A single head of masked self-attention predicts
the class of the next subword, and the subword's share of its class in the
training corpus completes the probability.  Long texts are cut into
overlapping windows: each window scores only what the one before has not, with
the overlap as context, so every subword is scored once.

Training takes in the whole corpus and grows with it.  The subwords' classes come
from counts of all neighbours.  The weights are fitted in rounds: each task descends
on its share of the round's windows, and the tasks' weights are averaged.  The rounds
share out all windows, so every subword of every training text is learnt from once.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.byte_pairs import VOCABULARY, loaded_pairs
from keyshift.llm.common import settled, text_or_empty, with_library
from keyshift.sources.store import read_table

# Subwords a window holds, and how many of them are context already scored.
WINDOW, OVERLAP = 32, 8
# Each round of training takes every third window, other ones each time.
ROUNDS = 3
STEP_WINDOWS, STEP_SIZE = 16, 0.1
# Subwords that one training task reads, so that tasks return less than they read.
TASK_SUBWORDS = 8_000_000
# Subwords that a training task unpacks at a time: whole steps of each round.
PART_SUBWORDS = 512 * WINDOW * ROUNDS * STEP_WINDOWS
WIDTH, CLASSES = 16, 32
# Subwords are told apart by how often neighbours of so many kinds stand on each side.
NEIGHBOURS = 16
# Words whose counts every task holds, at most; texts' other words are looked up by a join.
FREQUENT_WORDS = 200_000
# Windows scored at a time, and distinct words a task counts before it passes them on.
BATCH_WINDOWS, HELD_WORDS = 512, 500_000
# One document in seven is held out of training.
FOLDS, HELD_OUT_FOLD = 7, 2
# The end of a text, as a word: no word can contain a space.
END_WORD = b" end "
# Numbers in a row when tasks' vectors are added up.
VECTOR_PART = 8_192
# Lets a place of a window see itself and earlier places.
_SEEN = np.tril(np.ones((WINDOW, WINDOW), np.float32))


class Attention(NamedTuple):
    """The model's weights; ``log_share`` is each subword's log share of its class."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    classes: np.ndarray
    log_share: np.ndarray

    def forward(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Log-probabilities of the next subword's class at each place of the windows, and
        what the way there has computed."""
        x = self.embedding[ids] + self.position
        # One product over all windows' places is faster than one for each window.
        places = x.reshape(-1, WIDTH)
        q, k, v = ((places @ w).reshape(x.shape) for w in (self.query * np.float32(WIDTH**-0.5), self.key, self.value))
        attention = q @ k.transpose(0, 2, 1)
        # Within these bounds neither the powers nor their sums leave the range of a float.
        np.exp(np.clip(attention, -80, 80, out=attention), out=attention)
        attention *= _SEEN
        attention /= attention.sum(-1, keepdims=True)
        hidden = x + attention @ v
        logits = hidden.reshape(-1, WIDTH) @ self.output + self.bias
        np.clip(logits, -80, 80, out=logits)
        logits -= np.log(np.exp(logits) @ np.ones((CLASSES, 1), np.float32))
        return logits.reshape(*ids.shape, CLASSES), x, q, k, v, attention, hidden

    def log10(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """The log10 probability of each text, its end included."""
        bound = np.array([end], np.int32)
        flat = np.concatenate([part for ids in texts for part in (bound, ids, bound)] + [np.zeros(WINDOW + 1, np.int32)])
        sizes = np.array([len(ids) + 1 for ids in texts])
        offsets = np.r_[0, np.cumsum(sizes + 1)[:-1]]
        step = WINDOW - OVERLAP
        counts = 1 + -(-np.maximum(sizes - WINDOW, 0) // step)
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        total = np.zeros(len(texts))
        place = np.arange(WINDOW)
        for at in range(0, len(owner), BATCH_WINDOWS):
            own, n = owner[at:at + BATCH_WINDOWS], nth[at:at + BATCH_WINDOWS]
            index = (offsets[own] + n * step)[:, None] + place
            targets = flat[index + 1]
            logs = np.take_along_axis(self.forward(flat[index])[0], self.classes[targets][..., None], 2)[..., 0]
            new = ((n * step)[:, None] + place < sizes[own][:, None]) & ((n == 0)[:, None] | (place >= OVERLAP))
            np.add.at(total, own, ((logs + self.log_share[targets]) * new).sum(1))
        return total / np.log(10)


def _subword_classes(near: np.ndarray) -> np.ndarray:
    """Subwords grouped by their neighbours: k-means over the shares of what stands before
    and after them."""
    weight = near.sum(1)
    near = np.sqrt(near / np.maximum(weight, 1)[:, None])
    centres = near[np.argsort(-weight, kind="stable")[:CLASSES]]
    for _ in range(8):
        classes = np.argmax(near @ centres.T, axis=1)
        sums = np.stack([np.bincount(classes, column * weight, CLASSES) for column in near.T], 1)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return classes.astype(np.int32)


def untrained(near: np.ndarray) -> Attention:
    """A model with random weights for subwords with these neighbours (see ``_neighbours``)."""
    random = np.random.default_rng(0)

    def weights(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.2).astype(np.float32)

    classes = _subword_classes(near)
    smooth = near[:, :NEIGHBOURS].sum(1) + 1.0
    log_share = np.log(smooth / np.bincount(classes, smooth, CLASSES)[classes]).astype(np.float32)
    return Attention(weights(len(near), WIDTH), weights(WINDOW, WIDTH), *(weights(WIDTH, WIDTH) for _ in range(3)),
                     weights(WIDTH, CLASSES), np.zeros(CLASSES, np.float32), classes, log_share)


def _neighbours(stream: np.ndarray, subwords: int) -> np.ndarray:
    """How often neighbours of each kind stand before and after each subword, in one row."""
    kinds = 2 * NEIGHBOURS
    before = stream[1:] * kinds + stream[:-1] % NEIGHBOURS
    after = stream[:-1] * kinds + NEIGHBOURS + stream[1:] % NEIGHBOURS
    return np.bincount(np.r_[before, after], minlength=subwords * kinds)


def descend(model: Attention, windows: np.ndarray, squares: list[np.ndarray]) -> None:
    """One step of gradient descent (Adagrad) on windows of WINDOW + 1 subwords; -1 fills up
    a shorter one.  Changes the model's weights and ``squares``, the sums of their squared
    gradients."""
    ids, filling = np.maximum(windows[:, :-1], 0), windows[:, 1:] < 0
    targets = model.classes[windows[:, 1:]]
    logs, x, q, k, v, attention, hidden = model.forward(ids)
    d = np.exp(logs)
    np.put_along_axis(d, targets[..., None], np.take_along_axis(d, targets[..., None], 2) - 1, 2)
    d[filling] = 0
    d /= filling.size - filling.sum()
    d_hidden = d @ model.output.T
    d_attention = d_hidden @ v.transpose(0, 2, 1)
    d_scores = attention * (d_attention - (d_attention * attention).sum(-1, keepdims=True))
    d_q = d_scores @ k * np.float32(WIDTH**-0.5)
    d_k, d_v = d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_hidden
    d_x = d_hidden + d_q @ model.query.T + d_k @ model.key.T + d_v @ model.value.T

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    # Only the embeddings of subwords in the windows change.
    order = np.argsort(ids, axis=None, kind="stable")
    rows, starts = np.unique(ids.ravel()[order], return_index=True)
    places = [rows, *[slice(None)] * 6]
    gradients = [np.add.reduceat(d_x.reshape(-1, WIDTH)[order], starts), d_x.sum(0), product(x, d_q), product(x, d_k),
                 product(x, d_v), product(hidden, d), d.sum((0, 1))]
    for weights, total, place, gradient in zip(model, squares, places, gradients):
        total[place] += gradient * gradient
        weights[place] -= STEP_SIZE * gradient / np.sqrt(total[place])


def _flat(weights: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights])


def _summed(rows: DataFrame, vector_of: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """The sum of the vectors that ``vector_of`` makes of each task's rows; empty without tasks."""
    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector = vector_of(frames).astype(np.float64)
        for at in range(0, len(vector), VECTOR_PART):
            yield pd.DataFrame({"at": [at], "numbers": [vector[at:at + VECTOR_PART]]})

    sums = rows.mapInPandas(parts, "at int, numbers array<double>").groupBy("at").agg(
        Summarizer.sum(array_to_vector("numbers")).alias("numbers")).collect()
    return np.concatenate([np.empty(0), *(row["numbers"].toArray() for row in sorted(sums, key=lambda row: row["at"]))])


def train(encoded: DataFrame, end: int) -> Attention:
    """The model fitted to the texts in ``ids`` (see ``_encoded``); ``end`` is the largest
    subword id and stands between texts.  Without texts it stays as initialised.

    The result depends a little on how the rows are dealt to tasks.
    """
    kind = np.min_scalar_type(end)
    size = encoded.agg(F.sum(F.length("ids"))).first()[0] or 0
    texts = encoded.select("ids").coalesce(1 + size // kind.itemsize // TASK_SUBWORDS)

    def streams(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        """The texts' subwords in parts; each starts with the last subword of the one before."""
        bound = np.array([end], kind).tobytes()
        for frame in frames:
            stream = np.frombuffer(b"".join([bound, *(part for ids in frame["ids"] for part in (ids, bound))]), kind)
            for at in range(0, len(stream) - 1, PART_SUBWORDS):
                yield stream[at:at + PART_SUBWORDS + 1].astype(np.int64)

    def neighbours(frames: Iterator[pd.DataFrame]) -> np.ndarray:
        return sum((_neighbours(stream, end + 1) for stream in streams(frames)), np.zeros((end + 1) * 2 * NEIGHBOURS))

    near = _summed(texts, neighbours)
    model = untrained(near.reshape(end + 1, -1) if len(near) else np.zeros((end + 1, 2 * NEIGHBOURS)))
    for nth in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def weighted(frames: Iterator[pd.DataFrame], nth: int = nth, shared=shared) -> np.ndarray:
            weights = [w.copy() for w in shared.value[:7]]
            own, squares = Attention(*weights, *shared.value[7:]), [np.full(w.shape, 1e-6, np.float32) for w in weights]
            seen = used = 0
            for stream in streams(frames):
                count = -(-(len(stream) - 1) // WINDOW)
                stream = np.r_[stream, np.full(count * WINDOW + 1 - len(stream), -1)]
                taken = np.arange((nth - seen) % ROUNDS, count, ROUNDS)
                seen, used = seen + count, used + len(taken)
                for at in range(0, len(taken), STEP_WINDOWS):
                    descend(own, stream[taken[at:at + STEP_WINDOWS, None] * WINDOW + np.arange(WINDOW + 1)], squares)
            # A task counts by the windows it has learnt from.
            return np.r_[_flat(weights) * np.float64(used), used]

        total = _summed(texts, weighted)
        if len(total) and total[-1]:
            sizes = [w.size for w in model[:7]]
            averages = np.split((total[:-1] / total[-1]).astype(np.float32), np.cumsum(sizes)[:-1])
            model = Attention(*(a.reshape(w.shape) for a, w in zip(averages, model)), *model[7:])
    return model


def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) >> 1


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= HELD_WORDS:
            self.clear()
        self[word] = digest = _word_hash(word)
        return digest


def _words(text: bytes) -> list[bytes]:
    """The text's words with A-Z lower-cased (bytes know no other letters), then its end."""
    return [*text.lower().split(), END_WORD]


def _frequent(words: DataFrame) -> pd.DataFrame:
    """The most frequent words, by hash: as many whole classes of like counts as FREQUENT_WORDS allows."""
    level = F.floor(F.log2("n") * 8)
    # A few hundred levels, however many words there are.
    levels = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)
    fits = np.cumsum([row["count"] for row in levels]) <= FREQUENT_WORDS
    lowest = min((row["level"] for row, fit in zip(levels, fits) if fit), default=None)
    return words.filter(level >= F.lit(lowest)).toPandas().sort_values("key")


def scored(documents: DataFrame, path: str | None = None) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens (words and the end), n_known (those
    seen in training), train_tokens, base_score (log10 probability by add-one word counts)
    and score (log10 probability by the model).

    Documents whose crc32(doc_id) mod 7 is 2 are held out of training; a null doc_id counts
    as the empty string.  Null texts are empty and consist of their end.  Needs doc_id and
    text and ignores other columns.  Words are counted by 63-bit hashes.
    """
    spark = with_library(documents.sparkSession)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = max(loaded_pairs(vocabulary.value).tokens)
    kind = np.min_scalar_type(end)
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    docs = documents.select("doc_id", (fold == HELD_OUT_FOLD).alias("held_out"), text_or_empty(F.col("text")).alias("text"))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = loaded_pairs(vocabulary.value)
        for frame in frames:
            frame["ids"] = [ids.astype(kind).tobytes() for ids in pairs.encode_all(frame["text"])]
            yield frame[["doc_id", "held_out", "ids"]]

    # Encoding is most of the work, so it is done once; the texts can be read back from their ids.
    encoded = settled(docs.mapInPandas(encode, "doc_id bigint, held_out boolean, ids binary"))
    training = encoded.filter("not held_out")

    def texts_of(rows: pd.Series) -> Iterator[bytes]:
        tokens = loaded_pairs(vocabulary.value).tokens
        for ids in rows:
            yield b"".join(map(tokens.__getitem__, np.frombuffer(ids, kind).tolist()))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Counter()

        def passed_on() -> pd.DataFrame:
            return pd.DataFrame({"key": np.fromiter(map(_word_hash, words), np.int64, len(words)),
                                 "n": np.fromiter(words.values(), np.int64, len(words))})

        for frame in frames:
            for text in texts_of(frame["ids"]):
                words.update(_words(text))
                if len(words) >= HELD_WORDS:
                    yield passed_on()
                    words.clear()
        yield passed_on()

    words = settled(training.select("ids").mapInPandas(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = _frequent(words)
    shared = spark.sparkContext.broadcast((train(training, end), frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))
    scale = float(total + distinct + 1)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, keys, numbers = shared.value
        keys, numbers = np.r_[keys, np.iinfo(np.int64).max], np.r_[numbers, 0]
        logs, hashes = np.log10((numbers + 1) / scale), _Hashes()
        for frame in frames:
            rows = []
            for text in texts_of(frame["ids"]):
                found = _words(text)
                words = np.fromiter(map(hashes.__getitem__, found), np.int64, len(found))
                at = np.searchsorted(keys, words)
                known = keys[at] == words
                rows.append((len(words), int(known.sum()), float(logs[at[known]].sum()), words[~known]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "frequent_score", "rare"])
            # Some texts at a time, so that long ones do not add up.
            texts = [np.frombuffer(ids, kind) for ids in frame["ids"]]
            out["score"] = np.concatenate([model.log10(texts[i:i + 256], end)
                                           for i in range(0, len(texts), 256)] or [np.empty(0)])
            yield pd.concat([frame[["doc_id", "held_out"]].reset_index(drop=True), out], axis=1)

    schema = ("doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, frequent_score double, "
              "rare array<bigint>, score double")
    rows = settled(encoded.mapInPandas(score, schema)).withColumn("row", F.monotonically_increasing_id())
    # No frequent word is left here, so no key of this join is hot.
    rare = rows.select("row", F.explode_outer("rare").alias("key")).filter("key is not null").join(words, "key", "left").groupBy(
        "row").agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / scale)).alias("rare_score"), F.count("n").alias("n_rare"))
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability by word counts and by the attention model."""
    return scored(read_table(spark, root, "documents"))
