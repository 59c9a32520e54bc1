"""Benchmark windows found by fingerprints, against a search of every window."""

from __future__ import annotations

import re

from keyshift.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return WORD.findall((text or "").translate(UPPER))


def _brute(docs, items, window):
    cut = {}
    for item, text in items:
        words = _words(text)
        n = min(window, len(words))
        for s in range(len(words) - n + 1 if n else 0):
            cut.setdefault(tuple(words[s:s + n]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in {len(k) for k in cut}:
            for s in range(len(words) - n + 1):
                if (got := cut.get(tuple(words[s:s + n]))) is not None:
                    hit.update(range(s, s + n))
                    found |= got
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


def _tables(spark):
    passage = " ".join(f"w{i}" for i in range(14))
    items = [(1, passage), (2, "Short, ITEM here"), (3, "a a a a a a a a a a a a"), (4, None), (5, ""),
             (1, passage), (None, "nameless item of four"), (6, "Élan Ünter x y z"), (7, "one")]
    docs = [(1, "before " + passage.upper().replace(" ", ", ") + " after"), (2, passage[:-4]), (3, "w3 w4 w5 w6"),
            (4, "a " * 30), (5, None), (6, ""), (7, "it is a short item here!"), (7, "it is a short item here!"),
            (None, "nameless item of four"), (8, "élan ünter x y z"), (9, "Élan Ünter X Y Z"), (10, "one two" * 3000),
            (11, "w0 w1 w2 w3 w4 w5 w6 w7 w8 w9 gap w4 w5 w6 w7 w8 w9 w10 w11 w12 w13")]
    # ``item_id`` in the documents clashes with the benchmark's column.
    return (docs, items, spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item_id string"),
            spark.createDataFrame([(*i, "x") for i in items], "item_id bigint, text string, doc_id string"))


def test_matches_search_of_every_window(spark):
    docs, items, left, right = _tables(spark)
    for window in (10, 4, 1):
        got = sorted((tuple(r) for r in decontaminate.contamination(left, right, window).collect()), key=str)
        assert got == _brute(docs, items, window)


def test_drop_keeps_clean_rows_and_columns(spark):
    docs, items, left, right = _tables(spark)
    clean = {(d[0]) for d in _brute(docs, items, 10) if not d[2]}
    kept = decontaminate.drop_contaminated(left, right)
    assert kept.columns == left.columns
    assert {r["doc_id"] for r in kept.collect()} == clean


def test_empty_tables(spark):
    _, _, left, right = _tables(spark)
    assert decontaminate.contamination(left.limit(0), right).count() == 0
    assert {r["n_hit"] for r in decontaminate.contamination(left, right.limit(0)).collect()} == {0}
