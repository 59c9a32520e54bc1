"""Near-copy classes, components and vector links against brute force on small made-up inputs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from keyshift.llm import common, near_copies, vector_links
from keyshift.llm.grouping import components


def _classes(pairs):
    parent = {}

    def root(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x
    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return root


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(7, 7)] + [(1000, i) for i in range(1001, 1040)]
    root = _classes(links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: root(x) for pair in links if pair[0] != pair[1] for x in pair}


def _texts():
    rng = random.Random(3)
    rows = []
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(300)]
        for _ in range(4):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(300)] = "changed"
            rows.append(" ".join(copy))
    return [*rows, rows[0].upper(), None, "", "", "two words", "Two  words", "a " * 2000, "a " * 2001]


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_near_copies_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(common, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(near_copies, "BROADCAST_ROWS", broadcast_rows)
    texts = _texts()
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        seen: dict = {}
        shingles = set()
        for k in range(max(1, len(words) - 4) if words else 0):
            gram = tuple(words[k:k + 5])
            seen[gram] = seen.get(gram, 0) + 1
            shingles.add((gram, seen[gram]))
        sets[i] = shingles
    root = _classes((a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
                    and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    # The extra column clashes with one that the operator makes.
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, content int")
    assert {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(df).collect()} == {i: root(i) for i in sets}
    kept = near_copies.drop_near_copies(df.unionByName(df.limit(1)))
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in sets if root(i) == i)


def test_near_copies_among_reordered_texts(spark):
    # Rotations of a text hold the same words and look closer than its real near copy does.
    words = [f"w{i}" for i in range(400)]
    copy = ["changed" if i % 57 == 20 else w for i, w in enumerate(words)]
    texts = [" ".join(t[cut:] + t[:cut]) for t in (words, copy) for cut in range(0, 400, 50)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(df).collect()} == {i: i % 8 for i in range(16)}


def test_a_large_group_of_almost_near_copies_gives_few_links():
    # All texts share most of a template, so every pair looks promising and hardly any is a near copy.
    rng = random.Random(6)
    template = [f"t{i}" for i in range(300)]
    texts = []
    for number in range(150):
        words = list(template)
        for place in rng.sample(range(0, 300, 25), 7):
            words[place] = f"own{number}"
        texts.append(words)
    texts[40], texts[90], texts[91] = ([*texts[7][:-k], *["end"] * k] for k in (2, 9, 20))
    short = [(near_copies.shingles(" ".join(t)) >> np.uint64(32)).astype(np.uint32) for t in texts]
    kmers = [k.astype(np.uint64) for k in short]
    near = [(a, b) for a in range(150) for b in range(a)
            if near_copies.aligned_similarity(kmers[a], kmers[b]) >= near_copies.MIN_SIMILARITY]
    group = pd.DataFrame({"node": range(150), "kmers": [k.view(np.int32) for k in short]})
    for first in (None, np.arange(150) < 60):
        links = near_copies.joining_links(group, first).to_numpy().tolist()
        met = [(a, b) for a, b in near if first is None or first[a] != first[b]]
        assert len(links) < 150 and {tuple(sorted(p, reverse=True)) for p in links} <= set(met)
        found, root = _classes(links), _classes(met)
        assert all(found(a) == found(b) for a, b in met) and all(root(a) == root(b) for a, b in links)


def test_long_texts_align_within_small_memory():
    words = [str(i % 40_000) for i in range(60_000)]
    changed = ["other" if i % 97 == 0 else w for i, w in enumerate(words)]
    tracemalloc.start()
    share = near_copies.aligned_similarity(near_copies.shingles(" ".join(words)), near_copies.shingles(" ".join(changed)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert 0.88 < share < 0.92 and peak < 100_000_000


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((15, 24))
    rows = [(i, (base[i % 15] + 0.08 * rng.standard_normal(24)).tolist(), i % 2) for i in range(90)]
    rows += [(90 + i, base[0].tolist(), 0) for i in range(5)]
    odd = [(200, None, 0), (201, [], 0), (202, [0.0] * 24, 0), (203, [float("nan")] * 24, 0), (204, base[0].tolist(), None)]
    unit = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows}
    pairs = [(a, b) for a in unit for b in unit if a < b and unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98]
    root = _classes(pairs)
    links = {i: sum(i in p for p in pairs) for i in unit} | {i: 0 for i, _, _ in odd}
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.linked_vectors(df).collect()} == {
        i: (n, root(i)) for i, n in links.items()}
    assert vector_links.linked_vectors(df.limit(0)).count() == 0
