"""Secret scan with a trigram inverted index.

Every Spark task indexes the texts it holds: the index maps a trigram to the sorted texts that
contain it. Each rule's pattern is turned into a Boolean query over trigrams that any match must
contain; the query is answered by intersecting and joining posting lists, and only the texts it
leaves are searched with the pattern itself. A rule whose pattern has no mandatory trigram is
searched in every text. Postings stay on the task that made them, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.spans import Span, digest, join_spans
from quarry.llm.words import text_slices

try:
    from re import _constants as sre, _parser as sre_parser
except ImportError:
    import sre_constants as sre
    import sre_parse as sre_parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES

# A query is a list of alternatives; each alternative is the trigrams that must all occur.
Query = list[tuple[str, ...]]
MOST_ALTERNATIVES = 64


def trigram_query(pattern: str) -> Query | None:
    """Trigrams (lower case) that every match of ``pattern`` contains, or None if there are none.

    The pattern is expanded to the literal runs that each choice of its branches forces; a run is
    cut wherever the pattern allows more than one text. Trigrams that cover a run without gaps are
    enough, so overlapping ones are left out.
    """
    runs = _literals(sre_parser.parse(pattern, re.ASCII))
    found = [tuple(dict.fromkeys(r[min(i, len(r) - 3):][:3] for r in choice if len(r) > 2 for i in range(0, len(r), 3)))
             for choice in runs]
    return found if all(found) else None


def _literals(parsed) -> list[tuple[str, ...]]:
    """Each way through the pattern, as the literal runs it forces; '' in last place ends a run."""
    ways: list[tuple[str, ...]] = [("",)]
    for op, arg in parsed:
        if op is sre.LITERAL:
            parts = [(chr(arg).lower(),)]
        elif op is sre.SUBPATTERN:
            parts = _literals(arg[3])
        elif op is sre.BRANCH:
            parts = [way for branch in arg[1] for way in _literals(branch)]
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0] == 0 and arg[1] == 1 and len(arg[2]) == 1:
            parts = [("",), *_literals(arg[2])]
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0] > 0:
            parts = [(*way, "") for way in _literals(arg[2])]
        elif op is sre.AT:
            parts = [("",)]
        else:
            parts = [("", "")]
        if len(ways) * len(parts) > MOST_ALTERNATIVES:
            parts = [("", "")]
        ways = [(*way[:-1], way[-1] + part[0], *part[1:]) for way in ways for part in parts]
    return ways


class TrigramIndex:
    """Posting lists over the texts of one batch, ignoring ASCII case; a list is made when first asked for."""

    def __init__(self, texts: pa.Array):
        lower = pa.array(pc.ascii_lower(texts), pa.large_string())
        self.offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
        self.text = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[:self.offsets[-1]]
        self.lists: dict[str, np.ndarray] = {}

    def postings(self, gram: str) -> np.ndarray:
        """The sorted texts that contain ``gram``."""
        if gram not in self.lists:
            a, b, c = gram.encode()
            at = np.flatnonzero((self.text[:-2] == a) & (self.text[1:-1] == b) & (self.text[2:] == c))
            owner = np.searchsorted(self.offsets, at, side="right") - 1
            self.lists[gram] = np.unique(owner[at + 3 <= self.offsets[owner + 1]])
        return self.lists[gram]

    def search(self, query: Query) -> np.ndarray:
        """Texts that satisfy one of the alternatives."""
        hits = [np.empty(0, int)]
        for grams in query:
            found = self.postings(grams[0])
            for gram in grams[1:]:
                if not len(found):
                    break
                found = np.intersect1d(found, self.postings(gram), assume_unique=True)
            hits.append(found)
        return np.unique(np.concatenate(hits))


def matches(rule: Rule, compiled: re.Pattern, text: str) -> list[Span]:
    """Leftmost non-overlapping matches; those that are too short are dropped, not retried."""
    return [(rule.kind, m.start(), m.end()) for m in compiled.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least]


class Scanner:
    """The rules with their trigram queries and compiled patterns."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, trigram_query(r.pattern), re.compile(r.pattern, re.ASCII)) for r in rules]

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Spans of each text; only texts that a rule's query leaves are searched for it."""
        index, strings = TrigramIndex(texts), texts.to_pylist()
        spans: list[list[Span]] = [[] for _ in strings]
        for rule, query, pattern in self.rules:
            for i in range(len(strings)) if query is None else index.search(query):
                spans[i] += matches(rule, pattern, strings[i])
        return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (``key``, spans array<struct<kind, start, end>>) for every row of ``docs``.

    Offsets are in code points, the end exclusive. A null or empty text has no spans; repeated
    rows are scanned and returned as they are; other columns are ignored.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                spans = scanner.scan(pc.fill_null(part.column("_text"), ""))
                rows = [[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in spans]
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(rows, SPANS)], ["_key", "spans"])

    rows = docs.select(docs[key].alias("_key"), docs[text].alias("_text"))
    return (rows.mapInArrow(find, f"_key {key_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")
            .withColumnRenamed("_key", key))


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """``text`` with every stretch that spans cover replaced by one mark."""
    out, past = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= past:
            out += [text[past:start], mark]
        past = max(past, end)
    return "".join([*out, text[past:]])


def redact_secrets(texts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The texts without their secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(rules)
        for series in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(series, pa.string(), from_pandas=True)], ["text"])
            spans = [own for part in text_slices(batch) for own in scanner.scan(pc.fill_null(part.column("text"), ""))]
            yield pd.Series([redact(t, own) if own else t for t, own in zip(series, spans)], dtype=object)

    return clean(texts)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: number of base secrets by kind, digest of the base spans, and all spans as text."""
    kinds, base = tuple(r.kind for r in RULES), tuple(r.kind for r in BASE_RULES)
    return span_report(find_secrets(docs), kinds, base)


def span_report(found: DataFrame, kinds: tuple[str, ...], base: tuple[str, ...]) -> DataFrame:
    """Counts and digest of the ``base`` kinds, and the joined spans of all kinds, per row of ``found``."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[(s["kind"], s["start"], s["end"]) for s in own] for own in batch.column("spans").to_pylist()]
            own = [[s for s in spans if s[0] in base] for spans in rows]
            columns = [batch.column("doc_id")]
            columns += [pa.array([sum(s[0] == kind for s in spans) for spans in own], pa.int64()) for kind in base]
            columns += [pa.array([digest(join_spans(spans, kinds)) for spans in own], pa.string()),
                        pa.array([join_spans(spans, kinds) for spans in rows], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in base), "base_sha256", "spans"])

    id_type = found.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in base)
    return found.select("doc_id", "spans").mapInArrow(report, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")
