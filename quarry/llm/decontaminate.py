"""Benchmark items inside training texts, found by shared word sequences and local alignment.

Three-word sequences of the benchmark that also occur in a text are seeds. Around every seed the
text is aligned with the item word by word (Smith-Waterman), which scores edited copies as well.
Only the score decides: how many texts hold a seed says nothing about whether a text holds a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.words import gram_hashes, owners, plain_words, split_words, text_slices

SEED = 3
ITEMS = 5000  # benchmark items that one pass over the texts looks for
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.4  # of the score that an exact copy has; chance matches of natural text reach about a third
ALIGNED = 1 << 18  # words of text aligned at once


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the plain words of all texts, and the number of words of each."""
    words, counts = split_words(texts)
    index, forms = plain_words(words)
    return pd.util.hash_array(np.array(forms, object), categorize=False)[index] if len(forms) else np.empty(0, np.uint64), counts


def grams(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of ``SEED`` words within one text: their hashes and the positions where they start."""
    owner, found = owners(counts), gram_hashes(hashes, SEED)
    at = np.flatnonzero(owner[:len(found)] == owner[len(hashes) - len(found):]) if len(found) else np.empty(0, int)
    return found[at], at


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``windows``; 0 pads both."""
    slope = GAP * np.arange(windows.shape[1] + 1)
    row = np.zeros((len(items), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for column in items.T:
        same = (windows == column[:, None]) & (column != 0)[:, None]
        new = np.maximum(row + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(same, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - slope, axis=1) + slope
        best = np.maximum(best, row.max(axis=1))
    return best


def find_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for every text that holds an exact or edited copy of a benchmark item.

    ``score`` is the best alignment as a share of an exact copy's, at least ``LEAST_SCORE``. A copy has
    three words in a row of its item somewhere, so items of fewer words have none, and neither have
    null texts and null ids; repeated rows count once. The items are read in blocks of about
    ``ITEMS``, each with its own pass over all texts.
    """
    items = benchmark.select("item_id", "text").dropna().distinct()
    blocks = max(1, -(-items.count() // ITEMS))
    found = [_copies_of(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)) for b in range(blocks)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _copies_of(docs: DataFrame, items: DataFrame) -> DataFrame:
    rows = items.orderBy("item_id", "text").collect()
    hashes, counts = encode(pa.array([r.text for r in rows], pa.string()))
    starts = np.cumsum(counts) - counts
    seeds, at = grams(hashes, counts)
    order = np.argsort(seeds, kind="stable")
    seeds, at = seeds[order], at[order]
    item_of, place = owners(counts)[at], at - starts[owners(counts)[at]]
    maybe = np.zeros(1 << 22, bool)
    maybe[seeds >> np.uint64(42)] = True
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType
    ids = pa.array([r.item_id for r in rows], to_arrow_type(item_type))

    def score(text: np.ndarray, begin: np.ndarray, size: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Alignment of each item with its window of ``text``, as a share of an exact copy's."""
        share = np.zeros(len(item))
        order, start = np.argsort(-size, kind="stable"), 0
        while start < len(order):
            part = order[start:start + max(1, ALIGNED // size[order[start]])]
            own = item[part]
            left = np.zeros((len(part), counts[own].max()), np.uint64)
            right = np.zeros((len(part), size[part[0]]), np.uint64)
            for k, (i, b, n) in enumerate(zip(own, begin[part], size[part])):
                left[k, :counts[i]] = hashes[starts[i]:starts[i] + counts[i]]
                right[k, :n] = text[b:b + n]
            share[part] = align(left, right) / (MATCH * counts[own])
            start += len(part)
        return share

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                text, lengths = encode(part.column("text"))
                own, where = grams(text, lengths)
                likely = maybe[own >> np.uint64(42)]
                own, where = own[likely], where[likely]
                low, high = np.searchsorted(seeds, own), np.searchsorted(seeds, own, side="right")
                times = high - low
                where = np.repeat(where, times)
                seed = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
                doc, item = owners(lengths)[where], item_of[seed]
                first = np.cumsum(lengths) - lengths
                offset = where - first[doc] - place[seed]
                seen = pd.DataFrame({"doc": doc, "item": item, "near": offset // np.maximum(1, counts[item]), "offset": offset})
                near = seen.groupby(["doc", "item", "near"], sort=False)["offset"].agg(["min", "max"]).reset_index()
                doc, item = near["doc"].to_numpy(), near["item"].to_numpy()
                pad = counts[item] // 2 + 1
                begin = np.maximum(0, near["min"].to_numpy() - pad)
                size = np.minimum(lengths[doc], near["max"].to_numpy() + counts[item] + pad) - begin
                share = score(text, first[doc] + begin, size, item)
                good = share >= LEAST_SCORE
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc[good])), ids.take(pa.array(item[good])), pa.array(share[good])],
                                                 ["doc_id", "item_id", "score"])

    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return known.mapInArrow(search, f"doc_id {id_type}, item_id {item_type.simpleString()}, score double")
