"""Find personal data: identifiers of known shape, and others like them in context.

E-mail addresses, IP addresses, payment cards and phone numbers have a shape
that patterns recognise.  Identifiers of another shape (a local mail address,
a short phone number, a mistyped card) are found by bootstrapping: the words
before the known ones become contexts, contexts and the tokens that follow
them form a graph, and scores pass back and forth over it.  A context is
trusted when most of what follows it is of one kind; a token in trusted
contexts is taken for an identifier of that kind, and in turn supports its
other contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import BROADCAST_ROWS, join_small, let, settled, sha256_of, text_or_empty
from keyshift.sources.store import read_table

# The kinds, in the order of their spans at one position, with their patterns.
# Possessive quantifiers and lookbehinds keep the search linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# A text without this cannot hold a match.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Tokens that might be identifiers: with a digit or an at sign.
CANDIDATE = r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z._+-]*+[0-9@])[A-Za-z0-9@._+-]*[A-Za-z0-9]"
MIN_CANDIDATE_CHARS = 5
_MARK = "\u0001"
_SPANS = "array<struct<start:int,kind:int,end:int>>"
_TOKENS = "array<struct<value:string,context:string,kind:int,start:int,end:int>>"

# Bootstrapping: distinct identifiers, known or learnt, that a context needs, the share of
# a context's tokens that must be of the kind, and the score a token needs.
MIN_SUPPORT = 5
MIN_PRECISION = 0.8
MIN_SCORE = 0.8


def _pieces(text: Column, pattern: str) -> Column:
    """The text cut at the pattern's matches: even elements lie between, odd ones match."""
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit("\u0002")), pattern, f"{_MARK}$0{_MARK}")
    return F.split(marked, _MARK)


def _placed(pieces: Column) -> Column:
    """Every match with its place: start, end, value and before (the text since the last match)."""
    kind = "struct<start:int,end:int,value:string,before:string>"
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("out"))

    def step(parts: Column):
        def add(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(parts[i - 1])
            end = start + F.length(parts[i])
            found = F.struct(start.alias("start"), end.alias("end"), parts[i].alias("value"), parts[i - 1].alias("before"))
            return F.struct(end.alias("at"), F.concat(acc["out"], F.array(found)).alias("out"))
        return F.when(F.size(parts) > 1, F.aggregate(
            F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2)), zero, add, lambda acc: acc["out"])).otherwise(
            F.array().cast(f"array<{kind}>"))

    return let(pieces, step)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weigh(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _tokens(text: Column, pattern: str, kind: int | None, keep) -> Column:
    """The pattern's matches that ``keep`` accepts, each with its place, its kind and the
    two words before it (empty where fewer stand since the last match)."""
    def described(s: Column) -> Column:
        context = F.regexp_extract(F.lower(F.substring(s["before"], -80, 80)), r"(\S+\s+\S+)[\s(]*$", 1)
        return F.struct(s["value"].alias("value"), context.alias("context"), F.lit(kind).cast("int").alias("kind"),
                        s["start"].alias("start"), s["end"].alias("end"))
    return F.transform(F.filter(_placed(_pieces(text, pattern)), lambda s: keep(s["value"])), described).cast(_TOKENS)


def _known(text: Column) -> Column:
    """The identifiers of known shape in a text."""
    def valid(kind: str):
        return lambda value: _is_valid(kind, value)
    none = F.array().cast(_TOKENS)
    return F.concat(*[F.when(F.contains(text, F.lit(_NEEDS[kind])), _tokens(text, PATTERNS[kind], i, valid(kind)))
                      .otherwise(none) for i, kind in enumerate(KINDS)])


def _unknown(text: Column) -> Column:
    """Tokens of no known shape that might be identifiers, where two words precede them."""
    def plausible(value: Column) -> Column:
        return (F.length(value) >= MIN_CANDIDATE_CHARS) & ~value.rlike(PATTERNS["email"]) & ~value.rlike(PATTERNS["ip"])
    return F.filter(_tokens(text, CANDIDATE, None, plausible), lambda t: t["context"] != "")


def _discovered(found: DataFrame) -> DataFrame:
    """Identifiers of other shapes, learnt from the contexts of the known ones: value, kind."""
    def tokens(column: str) -> DataFrame:
        return found.select(F.explode_outer(column).alias("t")).select("t.value", "t.context", "t.kind").filter("value is not null")

    graph = settled(tokens("known").unionByName(tokens("unknown")).filter("context <> ''")
                    .groupBy("context", "value").agg(F.min("kind").alias("kind")))
    seeds = graph.filter("kind is not null").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    sizes = graph.groupBy("context").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_SUPPORT)
    edges = graph.select("context", "value")
    learnt, before, now = seeds.limit(0), None, ()
    # Scores only rise, in steps of a thousandth, so this ends once nothing more is learnt.
    while now != before:
        scores = seeds.unionByName(learnt)
        support = edges.join(scores, "value").groupBy("context", "kind").agg(
            F.sum("score").alias("mass"), F.count(F.lit(1)).alias("found"))
        trusted = settled(support.filter(F.col("found") >= MIN_SUPPORT).join(sizes, "context").select(
            "context", "kind", F.least(F.col("mass") / F.col("n"), F.lit(0.999)).alias("precision"),
        ).filter(F.col("precision") >= MIN_PRECISION))
        if trusted.isEmpty():
            break
        # A token in several trusted contexts is doubted only if all of them are wrong.
        doubt = F.exp(F.sum(F.log(1 - F.col("precision"))))
        learnt = settled(join_small(edges, trusted, ["context"], "inner").groupBy("value", "kind").agg(
            F.round(1 - doubt, 3).alias("score")).filter(F.col("score") >= MIN_SCORE).join(
            seeds.select("value"), "value", "left_anti"))
        before, now = now, tuple(learnt.agg(F.count(F.lit(1)), F.sum(F.round(F.col("score") * 1000).cast("bigint"))).first())
    return learnt.groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, known and learnt, both sorted arrays of
    (start, kind, end) with code-point offsets and ``kind`` an index into KINDS.

    ``known`` are matches of known shape: leftmost and non-overlapping per kind, without
    those that fail the kind's check.  ``learnt`` are those found by their context; they
    overlap no known one.  Needs doc_id and text and ignores other columns; a null text
    is empty and has none.  Repeated rows keep their number.
    """
    text = text_or_empty(F.col("text"))
    found = settled(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text")).select(
        "doc_id", "text_hash", _known(F.col("text")).alias("known"), _unknown(F.col("text")).alias("unknown")))
    places = found.select("doc_id", "text_hash", F.explode_outer("unknown").alias("t")).filter("t is not null").select(
        "doc_id", "text_hash", "t.start", "t.end", "t.value")
    learnt = join_small(places, _discovered(found), ["value"], "inner").groupBy(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("start", "kind", "end")).cast(_SPANS).alias("learnt"))
    known = F.array_sort(F.transform("known", lambda t: F.struct(t["start"], t["kind"], t["end"])).cast(_SPANS))
    apart = F.filter("learnt", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.select("doc_id", "text_hash", known.alias("known")).join(
        learnt, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "text_hash", "known", F.coalesce(F.array_sort(apart), F.array().cast(_SPANS)).alias("learnt"))


def _listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _redacted(text: Column, spans: Column) -> Column:
    """The text with each run of overlapping spans replaced by the kind of its first one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        more = F.when(s["start"] >= acc["at"], F.array(before, F.get(names, s["kind"]))).otherwise(
            F.array().cast("array<string>"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], more).alias("out"))

    return F.aggregate(spans, zero, cut, lambda acc: F.concat(
        F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind in brackets, and n_chars (if
    there is such a column) counted anew.  Texts without any, null ones too, stay as they are."""
    spans = personal_data(documents).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        F.array_sort(F.concat("known", "learnt")).alias("_spans")).filter(F.size("_spans") > 0).dropDuplicates(["_id", "_hash"])
    spans = settled(spans)
    spans = F.broadcast(spans) if spans.count() <= BROADCAST_ROWS else spans
    joined = documents.join(spans, documents["doc_id"].eqNullSafe(F.col("_id"))
                            & (F.xxhash64(documents["text"]) == F.col("_hash")), "left")
    text = F.when(F.col("_spans").isNotNull(), _redacted(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    out = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast("bigint"))
                             .otherwise(F.col("n_chars")))
    return out.select(*documents.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: how much of each kind and where."""
    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")
    return personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *[count(i) for i in range(len(KINDS))], sha256_of(_listed(F.col("known"))).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "learnt"))).alias("spans"))
