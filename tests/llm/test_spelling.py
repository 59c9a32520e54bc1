"""Spelling variants against a brute-force comparison of all word pairs."""

from __future__ import annotations

import random

import pytest

from keyshift.llm import spelling

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def _near(a: str, b: str) -> bool:
    """Whether one edit turns a into b, by trying every edit of the shorter word's places."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts: dict[str, int], ratio: int = 2) -> set[tuple]:
    near = {w: sorted((v for v in counts if _near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_forms_equal_brute_force(spark, block):
    # Made-up words of few letters, so that many are near each other, with long runs of one letter.
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(5, 8))) for _ in range(400)}
    words |= {"a" * n for n in range(5, 12)} | {"b" * 300, "b" * 301, "ÿ" * 200 + "c", "ÿ" * 200 + "d"}
    counts = {w: pick.choice([3, 4, 6, 8, 13, 40, 90]) for w in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert {tuple(r) for r in spelling.spelling_forms(rows, block=block).select(COLUMNS).collect()} == _expected(counts)


def test_words_of_whole_texts(spark):
    texts = [None, "", "Größe GRößE größe", "x" * 5 + " " + "y" * 4, "house house House's hous3 houses",
             "houses-houses ñandú", "ab " * 10_000 + "xxxxx", "XXXXX xxxxxx"]
    documents = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id int, text string, n string")
    got = {r["word"]: r["n"] for r in spelling.word_counts(documents).collect()}
    assert got == {"größe": 3, "house": 3, "houses": 3, "xxxxx": 3}
    forms = {r["word"]: (r["form"], r["n_near"]) for r in spelling.spelling_variants(documents).collect()}
    assert forms == {"größe": (None, 0), "house": (None, 1), "houses": (None, 1), "xxxxx": (None, 0)}


def test_no_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id int, text string")).columns == COLUMNS
    assert spelling.spelling_variants(spark.createDataFrame([(1, None)], "doc_id int, text string")).count() == 0


def test_forms_cannot_go_in_circles(spark):
    with pytest.raises(ValueError):
        spelling.spelling_forms(spark.createDataFrame([], "word string, n bigint"), ratio=1)
