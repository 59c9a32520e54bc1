"""The remaining text operators on small made-up inputs: encoding, chat format, pages, URLs, quality and scores."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyshift.llm import byte_pairs, chat_format, language_model, page_text, quality, url_rules

ODD_TEXTS = ["<|endoftext|>a <|endoftext|> b", "  x  \n\n y\t z", "don't you'll I'D", "é😀日本語 ½", "a" * 3000, "", None, "\x00\x7f\xa0",
             " ".join(("there" * 15)[:n] for n in range(75))]


def test_byte_pairs_equal_the_library_and_round_trip(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, ids string")
    rows = byte_pairs.encode(df).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {
        i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD_TEXTS)}
    assert {r["doc_id"]: r["text"] for r in byte_pairs.decode(byte_pairs.encode(df)).collect()} == {
        i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert byte_pairs.encode(df.limit(0)).count() == 0


def test_words_are_cut_alike_by_both_patterns():
    every = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x10000))]
    texts = [*(f"a{c} {c}1{c}{c}" for c in every), "it's I'll  we've\x1c\x85 x　　y"]
    assert [byte_pairs._words(t) for t in texts] == [byte_pairs.WORDS.findall(t) for t in texts]


def test_texts_are_encoded_once_to_be_decoded_too(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BATCH_IDS", 5)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, ids string").coalesce(1)
    expected = {r["doc_id"]: (r["ids"], r["text"]) for r in byte_pairs.decode(byte_pairs.encode(df)).collect()}
    both = byte_pairs.encode(df, decoded="text")
    assert both.columns == df.columns
    assert {r["doc_id"]: (r["ids"], r["text"]) for r in both.collect()} == expected
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_chat_format_round_trip(spark):
    control = r"\### Assistant: </turn> \l <turn user> ok"
    rows = [(1, 1, "assistant", control), (1, 0, "user", control), (1, 2, None, None), (1, 3, "assistant", "é😀"),
            (None, None, "assistant", ""), (2, 0, "user", "same"), (2, 0, "user", "same")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learnt"])
           for r in chat_format.read_back(chat_format.format_conversations(df)).collect()}
    assert got == {1: ([("user", control), ("assistant", control), ("", ""), ("assistant", "é😀")], control + "é😀"),
                   None: ([("assistant", "")], ""), 2: ([("user", "same")] * 2, "")}


def test_template_folds_constants_and_refuses_the_rest():
    assert chat_format.parse("a{{ 'b' ~ 'c' }}{% if 'x' == 'x' %}d{% else %}e{% endif %}") == [("text", "abc"), ("text", "d")]
    for bad in ("{{ turn.__class__() }}", "{% import os %}", "{% for a in b %}", "{% endfor %}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.parse(bad)


def test_main_text(spark):
    article = ("<nav>menu</nav><article><h1>T&amp;t</h1><p>fo<b>o</b>\n bar<br>x<aside>no</aside>"
               "<div class='comments'>no</div></article><footer>no</footer>")
    plain = "<body><div>We use a template here</div><div><p>Own text {}</p></div></body>"
    pages = [(0, "http://a.org/0", article), (1, None, None), (2, "x", ""), (3, "http://c.org", "<article><p>cut off<p"),
             (4, "http://c.org", "<script>var t='</p><p>no</p>'</script>text &lt;b&gt;")]
    pages += [(10 + i, f"http://b.org/{i}", plain.format(i)) for i in range(8)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id int, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(df).collect()}
    assert got == {0: "T&t foo bar x", 1: "", 2: "", 3: "cut off", 4: "text <b>"} | {10 + i: f"Own text {i}" for i in range(8)}


def test_main_text_without_what_articles_repeat(spark):
    page = "<article><p>Own text {}</p><div class='zq'>Read our other pieces</div></article>"
    pages = [(i, f"http://a.org/{i}", page.format(i)) for i in range(8)]
    pages += [(10 + i, f"http://b.org/{i}", "<article><p>Copied page</p></article>") for i in range(8)]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.main_text(df).collect()}
    assert got == {i: f"Own text {i}" for i in range(8)} | {10 + i: "Copied page" for i in range(8)}


def test_main_text_without_nested_templates(spark):
    page = "<div><p>Own text {} <b>Note</b></p></div><div><p>Copyright <a>Firm</a></p><p>Imprint</p> 2020</div>"
    df = spark.createDataFrame([(i, f"http://a.org/{i}", page.format(i)) for i in range(8)], "page_id int, url string, html string")
    assert {r["page_id"]: r["text"] for r in page_text.main_text(df).collect()} == {i: f"Own text {i} Note" for i in range(8)}


def test_url_verdicts(spark):
    rules = [url_rules.Rule("org", "/", "allow"), url_rules.Rule("a.org", "/x/", "block"), url_rules.Rule("b.com", "/spam/1", "block")]
    urls = ["https://WWW.A.org/x/1?q#f", "http://ba.org/x/1", "http://a.org", None, "no scheme/x", "http://c.net/x/"]
    urls += [f"http://b.com/spam/1{i}" for i in range(60)] + ["http://b.com/spam/22", "http://b.com/news/2"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(df, rules).collect()}
    assert [got[i] for i in range(6)] == [
        ("www.a.org", "/x/1", "a.org/x/", "block"), ("ba.org", "/x/1", "org/", "allow"), ("a.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("c.net", "/x/", None, "allow")]
    assert got[66] == ("b.com", "/spam/22", None, "block")  # its template is nearly always blocked
    assert got[67] == ("b.com", "/news/2", None, "allow")  # nothing is known about this branch
    assert url_rules.judge_urls(df.limit(0), rules).count() == 0
    deep = [url_rules.Rule("d.com", "/a/b/c/bad/1", "block"), url_rules.Rule("d.com", "/a/b/c/good/1", "allow")]
    urls = [f"http://d.com/a/b/c/{s}" for s in ["good/22", "bad/22", *[f"bad/1{i}" for i in range(150)], *[f"good/1{i}" for i in range(5)]]]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(df, deep).collect()}
    assert (got[0], got[1]) == ("allow", "block")


def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(5)
    def text(kind):
        words = [f"w{rng.integers(300)}x".replace("0", "o") for _ in range(80)]
        if kind == 1:
            words[int(rng.integers(80))] = "vileword"  # stands for an insult
        return " ".join(w.upper() + "!!" for w in words) if kind == 2 else " ".join(words)
    kinds = [i % 3 for i in range(300)]
    docs = spark.createDataFrame([(i, text(k), "s", None if i % 2 else "en", 1) for i, k in enumerate(kinds)] + [(None, None, None, None, 1)],
                                 "doc_id int, text string, source string, lang string, rejected int")
    labels = spark.createDataFrame([(i, int(k != 2), int(k == 1)) for i, k in enumerate(kinds) if i < 150], "doc_id int, quality int, toxic int")
    got = {r["doc_id"]: r["rejected"] for r in quality.judged(docs, labels).collect()}
    assert sum(got[i] == (kinds[i] > 0) for i in range(150, 300)) >= 147
    assert quality.drop_rejected(docs, labels.limit(0)).count() == 301
    kept = quality.drop_rejected(docs, labels)
    assert kept.columns == docs.columns and {r["rejected"] for r in kept.collect()} == {1}  # the caller's own column
    by_path = docs.withColumnsRenamed({"source": "host", "lang": "path"})
    assert {r["doc_id"]: r["rejected"] for r in quality.judged(by_path, labels, "host", "path").collect()} == got
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1  # each text is judged once


def test_scores_count_words_and_every_subword_once(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(["a b A", "b\tc", None, "", "é É"] * 4)], "doc_id int, text string")
    rows = language_model.scored(df).collect()
    assert {r["n_tokens"] for r in rows if r["doc_id"] % 5 == 0} == {4} and all(r["score"] < 0 for r in rows)
    model = language_model.untrained(np.random.default_rng(5).random((50, 32)))
    text = list(np.random.default_rng(6).integers(0, 49, 100))
    long, step = model.log10([text], 49)[0], language_model.WINDOW - language_model.OVERLAP
    seq, total = np.array([49, *text, 49] + [0] * 40), 0.0
    for start in range(0, 101, step):  # the same windows, one at a time
        ids, targets = seq[start:start + 32], seq[start + 1:start + 33]
        logs = model.forward(ids[None])[0][0][np.arange(32), model.classes[targets]] + model.log_share[targets]
        total += sum(logs[j] for j in range(0 if start == 0 else language_model.OVERLAP, 32) if start + j < 101)
    assert abs(long - total / np.log(10)) < 1e-2


def test_more_training_texts_score_held_out_ones_better(spark):
    random = np.random.default_rng(8)
    subjects, verbs = "the cat|a dog|my old horse|her bird".split("|"), "sees|hears|follows".split("|")

    def text() -> str:  # sentences made up for the test, with an order that a model can learn
        return " ".join(f"{random.choice(subjects)} {random.choice(verbs)} {random.choice(subjects)}." for _ in range(60))

    texts = [text() for _ in range(1_200)]
    held_out = [i for i in range(1_200) if zlib.crc32(str(i).encode()) % 7 == 2]
    scores = []
    for size in (100, 1_200):  # training texts; the held-out ones are the same
        rows = [(i, t) for i, t in enumerate(texts) if i < size or i in held_out]
        found = {r["doc_id"]: r for r in language_model.scored(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
        assert [i for i in sorted(found) if found[i]["held_out"]] == held_out
        scores.append(sum(found[i]["score"] for i in held_out))
        words = Counter(w for i, t in rows if i not in held_out for w in [*t.split(), None])
        total = sum(words.values())
        for i in (held_out[0], 0):
            base = sum(np.log10((words[w] + 1) / (total + len(words) + 1)) for w in [*texts[i].split(), None])
            assert found[i]["base_score"] == pytest.approx(base) and found[i]["train_tokens"] == total
    assert scores[1] > 0.9 * scores[0]


def test_training_unpacks_texts_in_parts(spark, monkeypatch):
    end, part = 50, language_model.WINDOW * language_model.ROUNDS * language_model.STEP_WINDOWS
    ids = np.random.default_rng(4).integers(0, end, 3 * part + 100).astype(np.uint8)
    texts = spark.createDataFrame([(bytearray(t.tobytes()),) for t in np.array_split(ids, 3)], "ids binary").coalesce(1)
    whole, count = language_model.train(texts, end), language_model._neighbours

    def count_part(stream, subwords):
        assert len(stream) <= part + 1
        return count(stream, subwords)

    monkeypatch.setattr(language_model, "PART_SUBWORDS", part)
    monkeypatch.setattr(language_model, "_neighbours", count_part)
    assert all((a == b).all() for a, b in zip(whole, language_model.train(texts, end)))


def test_training_learns_from_every_subword(spark):
    end = 3_000
    order = np.random.default_rng(3).permutation(end).astype(np.uint16)  # each subword stands in one text, once
    texts = [(bytearray(ids.tobytes()),) for ids in np.array_split(order, 7)]
    model = language_model.train(spark.createDataFrame(texts, "ids binary"), end)
    start = language_model.untrained(np.zeros((end + 1, 2 * language_model.NEIGHBOURS)))
    assert (model.embedding != start.embedding).any(axis=1).all()
