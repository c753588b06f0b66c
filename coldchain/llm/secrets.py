"""Secret scanning with an assignment-aware lexer.

Three patterns find assigned credentials, access keys and long hexadecimal runs.
Beyond these, texts are read as source code or configuration: assignments, with or
without a declared type, several at once too, call arguments and tuples become pairs of
name and literal. Constants are carried to the names that refer to them, and a literal
is a secret if a sensitive name receives it and it looks like one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.llm.texts import read_documents, utf8_texts

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
HINTS = ("password", "passwd", "secret", "token", "api")  # one of them is in every ASSIGN match

# Names and what joins them to a value. Between them may stand a type, after a colon or, if
# the declaration starts with a keyword, after a space. "name(" and "'name'," join as well.
PAIR = re.compile(r"""\b(?:var|const)[ \t]++(\w++)[ \t]++[\w.*\[\]]++[ \t]*+=(?!=)"""
                  r"""|(?<![\w.-])((?:[A-Za-z_][\w.]*+[ \t]*+,[ \t]*+){0,8}+)([\w.-]++)["'\]]{0,2}+"""
                  r"""(?:[ \t]*+:[ \t]*+[\w.\[\]|<>?, ]{1,80}+=(?=[ \t]*+[^\s=>])|[ \t]*+(?::=|=>|[:=](?![:=]))"""
                  r"""|(?<!["'\]])(\()(?=["'])|(?<=["'])(,)(?=[ \t]*+["']))""", re.ASCII)
STRING = r"""[rbuf]?"((?:[^"\\\n]|\\.)*+)"|[rbuf]?'((?:[^'\\\n]|\\.)*+)'"""
JOINS = ("=", ":", '("', "('", '",', "',")  # one of them is in every PAIR match
# A bare value ends where the next pair's colon or equals sign stands, but may be padded.
BARE = r"""([^\s"'`,;(){}\[\]<>:=]++(?:={1,2}+(?![^\s"'`,;(){}\[\]<>]))?)"""
TERM = re.compile(rf"""[ \t]*+(?:{STRING}|\$\{{?([A-Za-z_]\w*+)\}}?|{BARE})""", re.ASCII)
ARGUMENTS = re.compile(r"\(([^()\n]*+)")
STRINGS = re.compile(STRING)
LOOKUP = re.compile(r"(?i)get|env|read|load|fetch|lookup")  # calls whose first argument names a value
PLUS = re.compile(r"[ \t]*\+")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")
# How strongly a part of a name says that its value is secret, and parts that deny it.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "private": 0.6, "access": 0.5, "auth": 0.6,
             "key": 0.5, "signing": 0.5, "encryption": 0.5, "bearer": 0.9, "api": 0.5, "pass": 0.6}
HARMLESS = {"length", "len", "count", "size", "url", "uri", "path", "file", "name", "type", "field", "label",
            "id", "expiry", "expires", "ttl", "hint", "policy", "public", "regex", "pattern", "limit"}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|undefined|change_?me|example|placeholder|"
                         r"your[_-].*|test|dummy|redacted|todo)$")


def name_score(name: str) -> float:
    """0 (harmless) to 1 (surely secret), from the words a name is made of."""
    parts = [p.lower() for p in WORDS.findall(name)]
    if not parts or parts[-1] in HARMLESS:
        return 0.0
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def literal_score(value: str) -> float:
    """0 to 1 by length, variety of characters and randomness."""
    if len(value) < 6 or PLACEHOLDER.match(value) or any(c.isspace() for c in value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    classes = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit)) \
        + any(not c.isalnum() for c in value)
    return min(1.0, entropy / 3.5) * (0.5 + 0.25 * min(classes - 1, 2))


def call_literals(text: str, function: str, at: int) -> tuple[list[tuple], int]:
    """The strings among the arguments of a call, and where these end. The first argument
    of a call that looks a value up is a name, not a value."""
    arguments = ARGUMENTS.match(text, at)
    found = [(m[m.lastindex], *m.span(m.lastindex), True) for m in STRINGS.finditer(text, *arguments.span(1))]
    return found[1:] if LOOKUP.search(function) else found, arguments.end() + 1


def terms_at(text: str, at: int) -> tuple[list[tuple], int]:
    """The value that starts at ``at`` as terms joined by plus signs, and where it ends.

    A term is ``(value, start, end, quoted)``; one that can only be a reference has no
    start. Quoted strings and bare configuration values are literals; a bare word may
    also name a constant."""
    terms = []
    while term := TERM.match(text, at):
        group, at = term.lastindex, term.end()
        if group == 4 and text.startswith("(", at):
            literals, at = call_literals(text, term[4], at)
            terms += literals
        else:
            terms.append((term[3], None, None, False) if group == 3 else (term[group], *term.span(group), group < 3))
        if not (plus := PLUS.match(text, at)):
            break
        at = plus.end()
    return terms, at


def assignments(text: str):
    """Every pair of a text: the name, the terms of its value and whether the name
    stands for that value from there on, as it does not for call arguments and tuples."""
    at = 0
    while pair := PAIR.search(text, at):
        at, name = pair.end(), pair[1] or pair[3].lstrip("-.0123456789")
        terms, end = terms_at(text, at)
        values = [terms]
        # Names that start a line and as many values belong together one by one.
        if pair[2] and not text[max(0, pair.start() - 80):pair.start()].rpartition("\n")[2].strip():
            names = [n.strip() for n in pair[2].split(",")[:-1]] + [name]
            while len(values) < len(names) and text.startswith(",", end):
                terms, end = terms_at(text, end + 1)
                values.append(terms)
            if len(values) == len(names):
                yield from ((n, v, True) for n, v in zip(names, values) if v)
                continue
        if values[0]:
            yield name, values[0], not (pair[4] or pair[5])


def joined_literals(parts: list, repeats: int = 64) -> list[tuple[str, int, int]]:
    """The literals of nested ``parts`` in order. After the first ``repeats`` of them, a
    part that came up before is skipped, as names joined with themselves grow without end."""
    literals, seen, ahead = [], set(), parts[::-1]
    while ahead:
        part = ahead.pop()
        if len(literals) >= repeats and id(part) in seen:
            continue
        seen.add(id(part))
        if isinstance(part, list):
            ahead += part[::-1]
        else:
            literals.append(part)
    return literals


def literal_spans(text: str, threshold: float = 0.45) -> list[tuple[str, int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants.

    Constants are carried in text order, so a name stands for its latest value."""
    constants: dict[str, list] = {}  # literals and the values of other constants
    found = set()
    for name, terms, lasting in assignments(text):
        parts = []
        for value, start, end, quoted in terms:
            if value in constants and not quoted:
                parts += [constants[value]] if constants[value] else []
            elif start is not None:
                parts.append((value, start, end))
        if lasting:
            constants[name] = parts
        sensitivity = name_score(name)
        if not sensitivity:
            continue
        literals = joined_literals(parts)
        # Joined literals are one secret: judged together, reported one by one.
        if sensitivity * literal_score("".join(v for v, _, _ in literals)) >= threshold:
            found.update(("literal", start, end) for _, start, end in literals if end > start)
    return list(found)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by start, then kind. A literal
    that one of the patterns already covers is not reported again."""
    spans, lower = [], text.lower()
    if any(h in lower for h in HINTS):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    # How far the spans that start at or before each place reach.
    starts = sorted(s for _, s, _ in spans)
    reach = list(accumulate((e for _, _, e in sorted(spans, key=lambda x: x[1])), max))
    for literal in literal_spans(text) if any(j in text for j in JOINS) else []:
        before = bisect_right(starts, literal[1])
        if not before or reach[before - 1] < literal[2]:
            spans.append(literal)
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each whole text: ``doc_id`` and ``spans``, an array of (kind, start,
    end) with ends exclusive, in code points.

    Null and empty texts have no spans. Repeated rows are scanned alike; columns other
    than doc_id and text are ignored.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text.decode())]
                     for text in utf8_texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(item))],
                                             names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def mask(text: str, mark: str = "<secret>") -> str:
    """The text with each secret replaced by ``mark``; of an assignment only the value."""
    pieces, at = [], 0
    for kind, start, end in secret_spans(text):
        if kind == "assign":
            start = ASSIGN.match(text, start).start(2)
        if end > at:
            pieces += [text[at:max(start, at)], mark] if start >= at else []
            at = end
    return "".join([*pieces, text[at:]])


def mask_secrets(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The same table with secrets masked in ``text``; null texts stay null, and all
    other columns stay as they are."""
    def run(batches):
        for batch in batches:
            texts = [None if t is None else mask(t, mark) for t in batch.column("text").to_pylist()]
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field("text").type))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the number of secrets of each pattern, a checksum of their spans,
    and all spans as ``kind:start:end``."""
    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    spans = F.col("spans")
    base = joined(F.filter(spans, lambda s: s["kind"] != "literal"))
    return find_secrets(read_documents(spark, source_dir)).select(
        "doc_id", *map(number, KINDS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))
