"""Format conversations for training with a compiled template.

The template language has text, ``{{ expression }}``, ``for``, ``if`` /
``else`` and ``generation``, which marks what a model shall learn to write.
Expressions are string literals, names, fields of a turn, ``==``, ``~``
(concatenation) and the filter ``escape``; nothing else can be reached from a
template.  It is parsed into a syntax tree, constant parts are folded, and
each node becomes a Python closure that writes its part.

``escape`` keeps a text from holding the template's control strings, and can
be undone: backslashes and angle brackets become two-character codes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.llm.common import sha256_of, text_or_empty, with_library

TEMPLATE = (
    "{% for turn in turns %}<turn {{ turn.role | escape }}>\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
_TURN = re.compile(r"<turn ([^<>]*)>\n([^<>]*)</turn>\n")
_CODES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
_PLAIN = {code: char for char, code in _CODES.items()}
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_TERM = re.compile(r"\s*(?:'([^']*)'|\"([^\"]*)\"|([A-Za-z_]\w*)(?:\.([A-Za-z_]\w*))?)((?:\s*\|\s*escape)*)\s*")


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", lambda m: _CODES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\[\\lg]", lambda m: _PLAIN[m[0]], text)


class TemplateError(ValueError):
    """The template has a construct that the language lacks, or an unclosed block."""


class _Output:
    """Text written so far, and the (start, end) places under generation markers."""

    def __init__(self):
        self.parts, self.size, self.learnt = [], 0, []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


# Syntax tree: ("text", s), ("value", expression), ("for", name, list name, body),
# ("if", expression, body, else body), ("generation", body).
# Expressions: ("const", value), ("get", name, field), ("escape", e), ("join", a, b), ("equal", a, b).

def _expression(source: str) -> tuple:
    for sign, kind in (("==", "equal"), ("~", "join")):
        parts = re.split(rf"{sign}(?=(?:[^'\"]|'[^']*'|\"[^\"]*\")*$)", source, maxsplit=1)
        if len(parts) == 2:
            return _folded((kind, _expression(parts[0]), _expression(parts[1])))
    term = _TERM.fullmatch(source)
    if not term:
        raise TemplateError(f"cannot read the expression {source.strip()!r}")
    text = term[1] if term[1] is not None else term[2]
    value = ("const", text) if text is not None else ("get", term[3], term[4])
    for _ in range(term[5].count("escape")):
        value = _folded(("escape", value))
    return value


def _folded(e: tuple) -> tuple:
    """The expression, computed now if all its parts are constant."""
    if all(part[0] == "const" for part in e[1:]):
        return ("const", _value(e)({}))
    return e


def parse(template: str) -> list[tuple]:
    """The template's syntax tree, its constant parts folded."""
    tokens, at = [], 0
    for tag in _TAG.finditer(template):
        tokens.append(("text", template[at:tag.start()]))
        tokens.append(("value", tag[1]) if tag[1] is not None else ("block", tag[2].strip()))
        at = tag.end()
    tokens.append(("text", template[at:]))
    tree, _ = _body(iter(tokens), None)
    return tree


def _body(tokens, ends: tuple[str, ...] | None) -> tuple[list[tuple], str]:
    nodes: list[tuple] = []

    def text(s: str) -> None:
        if s and nodes and nodes[-1][0] == "text":
            nodes[-1] = ("text", nodes[-1][1] + s)
        elif s:
            nodes.append(("text", s))

    for kind, source in tokens:
        if kind == "text":
            text(source)
        elif kind == "value":
            value = _expression(source)
            text(value[1]) if value[0] == "const" else nodes.append(("value", value))
        elif ends and source in ends:
            return nodes, source
        elif loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(\w+)", source):
            nodes.append(("for", loop[1], loop[2], _body(tokens, ("endfor",))[0]))
        elif source.startswith("if "):
            test = _expression(source[3:])
            yes, end = _body(tokens, ("else", "endif"))
            no = _body(tokens, ("endif",))[0] if end == "else" else []
            if test[0] == "const":
                nodes += yes if test[1] else no
            else:
                nodes.append(("if", test, yes, no))
        elif source == "generation":
            nodes.append(("generation", _body(tokens, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unknown or misplaced block {source!r}")
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return nodes, ""


def _value(e: tuple) -> Callable[[dict], str]:
    kind = e[0]
    if kind == "const":
        return lambda names: e[1]
    if kind == "get":
        _, name, field = e
        return (lambda names: names[name][field]) if field else (lambda names: names[name])
    parts = [_value(part) for part in e[1:]]
    if kind == "escape":
        return lambda names: escape(parts[0](names))
    if kind == "join":
        return lambda names: parts[0](names) + parts[1](names)
    return lambda names: parts[0](names) == parts[1](names)


def _writer(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    steps = [_step(node) for node in nodes]

    def write(names: dict, out: _Output) -> None:
        for step in steps:
            step(names, out)
    return write


def _step(node: tuple) -> Callable[[dict, _Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda names, out: out.write(node[1])
    if kind == "value":
        value = _value(node[1])
        return lambda names, out: out.write(value(names))
    if kind == "if":
        test, yes, no = _value(node[1]), _writer(node[2]), _writer(node[3])
        return lambda names, out: (yes if test(names) else no)(names, out)
    body = _writer(node[-1])
    if kind == "for":
        def loop(names: dict, out: _Output) -> None:
            for item in names[node[2]]:
                body({**names, node[1]: item}, out)
        return loop

    def learn(names: dict, out: _Output) -> None:
        start = out.size
        body(names, out)
        out.learnt.append((start, out.size))
    return learn


@lru_cache(maxsize=16)
def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from turns (dicts with role and text) to the formatted conversation and
    the places in it that a model shall learn."""
    write = _writer(parse(template))

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write({"turns": turns}, out)
        return "".join(out.parts), out.learnt
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation formatted with TEMPLATE."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted (its text) and mask (the places to
    learn: start and end in code points).

    Needs conv_id, turn, role and text; other columns are ignored.  Rows go by turn, then
    role and text, null turns first; repeated rows stay; a null role or text is empty.
    Rows without a conv_id form one conversation.  A conversation is one string, so its
    turns meet in one row.
    """
    with_library(conversations.sparkSession)

    @F.pandas_udf("formatted string, mask array<struct<start:int,end:int>>")
    def rendered(turns: pd.Series) -> pd.DataFrame:
        render = compile_template(template)
        done = [render(list(t)) for t in turns]
        return pd.DataFrame({"formatted": [text for text, _ in done],
                             "mask": [[{"start": a, "end": b} for a, b in mask] for _, mask in done]})

    turn = F.struct("turn", text_or_empty(F.col("role")).alias("role"), text_or_empty(F.col("text")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", rendered("turns").alias("r")).select("conv_id", "r.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """The formatted conversations with turns (an array of role and text) and learnt (the
    text under the mask) as they were before escaping."""
    with_library(formatted.sparkSession)

    @F.pandas_udf("turns array<struct<role:string,text:string>>, learnt string")
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": role, "text": text} for role, text in read_turns(t)] for t in texts],
            "learnt": ["".join(unescape(t[m["start"]:m["end"]]) for m in mask) for t, mask in zip(texts, masks)]})

    return formatted.select("*", read("formatted", "mask").alias("_read")).select(*formatted.columns, "_read.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learnt text, read back from its formatted form."""
    done = read_back(format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), sha256_of(turns).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), sha256_of(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
