"""Personal data by shape against plain regular expressions, and by context on made-up texts."""

from __future__ import annotations

import re

from keyshift.llm import personal_data

SHAPES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute(text):
    found = [(m.start(), i, m.end()) for i, kind in enumerate(SHAPES)
             for m in re.finditer(SHAPES[kind], text or "") if _valid(kind, m[0])]
    return sorted(found)


# Made-up identifiers; none belongs to anyone.
TEXTS = [
    "write to a.b@example.com, c@@d.example.org or x@y@z.example.net.", "é😀 at 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111", "+1 (212) 555-0100 +44 20 7946 0958. +1 23",
    None, "", "a" * 50_000, "1" * 50_000, "a@b" * 2000, "\x01 10.1.1.1 \x01", "me@example.com._%+x@example.com", "a@b.c" + ".d" * 20_000,
]


def test_known_shapes_match_plain_patterns(spark):
    # The extra columns clash with names that the operator might use.
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, value string, kind int")
    got = {r["doc_id"]: [tuple(s) for s in r["known"]] for r in personal_data.personal_data(df).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_learns_identifiers_from_contexts(spark):
    texts = [f"Please call him. His email is user{i}@example.com thanks" for i in range(20)]
    texts += ["We know that his email is ops@localhost thanks", "The room number is 12345 today", "see page a1234 there"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["learnt"]] for r in personal_data.personal_data(df).collect()}
    at = texts[20].index("ops@")
    assert got.pop(20) == [(at, 0, at + len("ops@localhost"))]
    assert not any(got.values())
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(df).collect()}
    assert clean[20] == "We know that his email is [EMAIL] thanks" and clean[21] == texts[21]
    assert clean[0] == "Please call him. His email is [EMAIL] thanks"


def test_learnt_identifiers_support_further_contexts(spark):
    # Made-up addresses.  Only the first context has regular ones; each other adds one local address.
    texts = [f"please write to user{i}@example.com now" for i in range(60)]
    texts += [f"please write to local{i}@intern now" for i in range(10)]
    texts += [f"please {verb} as local{i}@intern now" for k, verb in enumerate(["enter", "reply", "sign", "post", "vote", "call"], 1)
              for i in range(k, k + 10)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["learnt"] for r in personal_data.personal_data(df).collect()}
    assert [i for i, spans in sorted(got.items()) if len(spans) != 1] == list(range(60))


def test_redaction_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a@example.com b@example.com", 27), (1, "a@example.com b@example.com", 27), (None, None, None)],
                               "doc_id bigint, text string, n_chars bigint")
    assert sorted(map(str, (tuple(r) for r in personal_data.redact(df).collect()))) == sorted(map(str, [
        (1, "[EMAIL] [EMAIL]", 15), (1, "[EMAIL] [EMAIL]", 15), (None, None, None)]))
    assert personal_data.redact(df.limit(0)).count() == 0
