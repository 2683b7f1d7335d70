"""Personal data in texts: fixed patterns, and a character tagger that learns from labelled spans.

The patterns find well-formed emails, IPv4 addresses, card and phone numbers. A BiLSTM-CRF tagger
trained on labelled spans adds what the patterns miss. Every kind holds a digit or an ``@``, so the
tagger reads the windows that contain one; the windows overlap, and a character takes its tag from
the window in which it lies closest to the middle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import tagger
from quarry.llm.secrets import SPANS, span_report
from quarry.llm.spans import Span
from quarry.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
ADDED = tuple(f"{kind}_like" for kind in KINDS)  # kinds of the spans that the tagger adds
WINDOW = 64
STRIDE = 32
TRAINING_TEXTS = 3000  # labelled texts that the tagger is fitted on, at most about so many
TRAINING_WINDOWS = 2000  # windows of those texts, at most
LEAST_ADDED = 7  # characters of an added span
LEAST_CLUES = {"email": 1, "ip": 4, "card": 7, "phone": 7}  # digits or ``@`` in it; 1.1.1.1 has four

CLUE = re.compile(r"[0-9@]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind; a match that fails its check is dropped."""
    found: list[Span] = []
    past = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > past and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            past = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-9:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _windows(points: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a clue; together they cover every clue twice where possible."""
    clues = np.flatnonzero(((points >= 48) & (points <= 57)) | (points == 64)) // STRIDE
    return np.union1d(clues, np.maximum(clues - 1, 0)) * STRIDE


def _codes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Character classes of each window, as rows; beyond the text they are zero."""
    padded = np.concatenate([tagger.encode(points), np.zeros(WINDOW, np.int64)])
    return padded[starts[:, None] + np.arange(WINDOW)]


def _tags(spans: list[Span], length: int) -> np.ndarray:
    tags = np.zeros(length + WINDOW, np.int64)
    for kind, start, end in spans:
        tags[start:end] = KINDS.index(kind) + 1
    return tags


def fit_tagger(labelled: DataFrame) -> dict[str, np.ndarray] | None:
    """Train on (text, spans) rows; None without any labelled window.

    At most ``TRAINING_WINDOWS`` windows, the first by hash, are brought to the driver.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, tags = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                if text and CLUE.search(text):
                    points = _points(text)
                    starts = _windows(points)
                    codes += [c.astype(np.uint8).tobytes() for c in _codes(points, starts)]
                    own = _tags([(s["kind"], s["start"], s["end"]) for s in spans], len(points))
                    tags += [own[s:s + WINDOW].astype(np.uint8).tobytes() for s in starts]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(tags, pa.binary())], ["codes", "tags"])

    windows = labelled.select("text", "spans").mapInArrow(cut, "codes binary, tags binary")
    rows = windows.orderBy(F.xxhash64("codes"), "codes", "tags").limit(TRAINING_WINDOWS).collect()
    if not rows:
        return None
    read = lambda name: np.frombuffer(b"".join(bytes(r[name]) for r in rows), np.uint8).reshape(-1, WINDOW).T.astype(np.int64)
    return tagger.train(read("codes"), read("tags"), len(KINDS) + 1)


def tagged_spans(model: dict[str, np.ndarray], texts: list[str]) -> list[list[Span]]:
    """Spans of the tagger in each text, the overlapping windows reconciled."""
    points = [_points(t) for t in texts]
    starts = [_windows(p) for p in points]
    found: list[list[Span]] = [[] for _ in texts]
    if not sum(map(len, starts)):
        return found
    codes = np.concatenate([_codes(p, s) for p, s in zip(points, starts)])
    tags = np.concatenate([tagger.decode(model, codes[at:at + 4096].T).T for at in range(0, len(codes), 4096)])
    middle = np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW))
    at = 0
    for i, own in enumerate(starts):
        if not len(own):
            continue
        joined, weight = np.zeros(len(points[i]) + WINDOW, np.int64), np.full(len(points[i]) + WINDOW, -1)
        for s in own:
            better = middle > weight[s:s + WINDOW]
            joined[s:s + WINDOW][better] = tags[at][better]
            weight[s:s + WINDOW][better] = middle[better]
            at += 1
        joined = joined[:len(points[i])]
        edges = np.flatnonzero(np.diff(joined, prepend=0, append=0))
        found[i] = [(KINDS[joined[a] - 1], int(a), int(b)) for a, b in zip(edges, edges[1:]) if joined[a]]
    return found


def _added(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    """Tagged spans that touch no pattern span, are long enough and hold the clues of their kind."""
    return [(f"{kind}_like", s, e) for kind, s, e in tagged
            if e - s >= LEAST_ADDED and len(CLUE.findall(text, s, e)) >= LEAST_CLUES[kind]
            and (kind != "email" or "@" in text[s:e]) and not any(s < b and a < e for _, a, b in base)]


def find_personal_data(docs: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """Return (doc_id, spans) for every row of ``docs``: pattern spans, and those the tagger adds.

    Offsets are in code points, the end exclusive. A null or empty text has no spans; repeated rows
    are returned as they are; other columns are ignored. Without a model only patterns are used.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = pc.fill_null(part.column("text"), "")
                clued = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
                strings = texts.take(pa.array(clued)).to_pylist()
                rows: list[list[dict]] = [[] for _ in range(len(texts))]
                for i, text, tagged in zip(clued, strings, tagged_spans(model, strings) if model else [[]] * len(strings)):
                    base = pattern_spans(text)
                    rows[i] = [{"kind": k, "start": s, "end": e} for k, s, e in base + _added(text, base, tagged)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, SPANS)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def labelled_sample(docs: DataFrame) -> DataFrame:
    """(text, spans) of about ``TRAINING_TEXTS`` texts, chosen by the hash of their id over the whole
    table; the labels are the pattern spans."""

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def label(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in pattern_spans(t)])

    buckets = 10 ** 12
    share = min(1.0, TRAINING_TEXTS / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) < int(share * buckets)).where(F.col("text").isNotNull())
    return chosen.select("text", label("text").alias("spans"))


def personal_report(docs: DataFrame) -> DataFrame:
    """Per document: number of pattern spans by kind, their digest, and all spans as text.

    The tagger is fitted on the pattern spans of a bounded sample of the same documents.
    """
    return span_report(find_personal_data(docs, fit_tagger(labelled_sample(docs))), KINDS + ADDED, KINDS)
