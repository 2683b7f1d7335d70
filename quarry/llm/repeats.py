"""Removing word sequences that an earlier document already has, found by recompression.

Every word has a name. In each round the names are split at random into openers and closers, and an
opener followed by a closer becomes one symbol with a new name. Names are hashes of what they stand
for, so all tasks name alike, and equal passages get equal symbols but at their edges. How far the
symbols depend on the words around them is tracked; a pair of neighbouring symbols that depends only
on words within a window occurs wherever that window does. So a window holding such a pair that no
other document has cannot repeat. A first exchange finds these pairs, and only the remaining windows
are compared, word sequence by word sequence, in a second one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.exchange import PACKED, pack, ranges_for, shared_keys
from quarry.llm.words import MULTIPLIER, gram_hashes, mix, owners, split_words, text_slices, word_hashes
from quarry.session import stored

WINDOW = 13
ROUNDS = 2
BEYOND = 1 << 40  # further than any text reaches
SHORT = np.uint64(0xFFFFFFFFFF000000)  # symbols are compared by 40 bits; a clash only costs a comparison
BYTES_PER_WORD = 6  # about; only sets the number of key ranges


def symbol_pairs(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of neighbouring symbols after all rounds, with the range of words that they depend on."""
    low, high = np.arange(len(names)), np.arange(len(names)) + 1
    for r in range(ROUNDS):
        same = owner[1:] == owner[:-1]
        opens = (mix(names ^ np.uint64(r + 1)) & np.uint64(1)) == 0
        merges = same & opens[:-1] & ~opens[1:]
        before, after = np.append(False, merges), np.append(merges, False)
        next_high = np.where(np.append(same, False), np.append(high[1:], 0), BEYOND)
        last_low = np.where(np.append(False, same), np.append(0, low[:-1]), -BEYOND)
        # an opener depends on what follows it, a closer that stays alone on what precedes it
        high = np.where(opens, np.maximum(high, next_high), high)
        low = np.where(opens | before, low, np.minimum(low, last_low))
        low = np.where(after, np.minimum(low, np.append(low[1:], BEYOND)), low)
        joined = mix(names * MULTIPLIER + np.append(names[1:], np.uint64(0)))
        names = np.where(after, joined, names)
        names, owner, low, high = names[~before], owner[~before], low[~before], high[~before]
    low, high = np.minimum(low[:-1], low[1:]), np.maximum(high[:-1], high[1:])
    good = (owner[:-1] == owner[1:]) & (high - low <= WINDOW)
    return mix(names[:-1] * MULTIPLIER + names[1:])[good], low[good], high[good]


def windows(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the window from each word on, and whether it lies in one text."""
    found = gram_hashes(hashes, WINDOW)
    return found, owner[:len(found)] == owner[len(hashes) - len(found):]


def kept_digest(text: bytes, gone: np.ndarray | None = None) -> str:
    words = text.split()
    return hashlib.sha256(b" ".join(words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g])).hexdigest()


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document.

    A word goes if it lies in a window of ``WINDOW`` words whose sequence also starts in a document
    with a smaller doc_id, judged on the input; the digest is that of the kept words joined by one
    space. Null and empty texts have no words. Rows with a null doc_id are left out, and rows that
    repeat a document count once.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    parts = ranges_for((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BYTES_PER_WORD)

    def name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, counts = split_words(part.column("text"))
                owner, first = owners(counts), np.cumsum(counts) - counts
                keys, low, _ = symbol_pairs(word_hashes(words), owner)
                of = owner[low]
                ids = part.column("doc_id").to_numpy()
                numbers = np.arange(len(of)) - np.searchsorted(of, of)
                yield from pack(keys & SHORT, ids[of], numbers, parts)

    shared = shared_keys(docs.mapInArrow(name_symbols, PACKED), parts)
    known = shared.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list(F.col("place").cast("int")).alias("shared"))

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, counts = split_words(part.column("text"))
                hashes, owner, first = word_hashes(words), owners(counts), np.cumsum(counts) - counts
                _, low, high = symbol_pairs(hashes, owner)
                of = owner[low]
                lists = part.column("shared")
                held = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
                own = np.ones(len(low), bool)
                own[np.searchsorted(of, held) + lists.flatten().to_numpy()] = False
                found, whole = windows(hashes, owner)
                change = np.zeros(len(hashes) + 2, np.int64)
                np.add.at(change, np.maximum(high[own] - WINDOW, 0), 1)
                np.add.at(change, low[own] + 1, -1)
                maybe = np.flatnonzero(whole & (np.cumsum(change)[:len(found)] == 0))
                ids = part.column("doc_id").to_numpy()
                has = np.bincount(owner[maybe], minlength=part.num_rows) > 0
                texts = pc.fill_null(part.column("text"), "")
                digests = [None if h else kept_digest(t.as_buffer().to_pybytes()) for h, t in zip(has, texts)]
                empty = pa.nulls(part.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.array(digests, pa.string()), texts.take(pa.array(np.arange(len(has)), mask=~has)),
                     pa.nulls(part.num_rows, pa.int64()), empty, empty, empty, empty], FIELDS)
                for packed in pack(found[maybe], ids[owner[maybe]], maybe - first[owner[maybe]], parts, later=True):
                    none = [pa.nulls(packed.num_rows, t) for t in (pa.int64(), pa.int64(), pa.string(), pa.string())]
                    yield pa.RecordBatch.from_arrays([*none, *packed.columns], FIELDS)

    once = docs.join(known, "doc_id", "left").select("doc_id", "text", "shared")
    both = stored(once.mapInArrow(name_windows, f"doc_id bigint, n_words bigint, sha string, text string, {PACKED}"), "repeat_windows")
    repeats = shared_keys(both.where(F.col("part").isNotNull()).select("part", "keys", "owners", "places", "flags"), parts, later=True)
    gone = repeats.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list(F.col("place").cast("int")).alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, removed = [], []
            for n, text, starts in zip(*(batch.column(c) for c in ("n_words", "text", "starts"))):
                change = np.zeros(n.as_py() + 1, np.int64)
                at = np.unique(starts.values.to_numpy()) if starts.is_valid else np.empty(0, int)
                change[at] += 1
                change[at + WINDOW] -= 1
                mask = np.cumsum(change)[:-1] > 0
                digests.append(kept_digest(text.as_buffer().to_pybytes(), mask))
                removed.append(int(mask.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])

    rows = both.where(F.col("doc_id").isNotNull())
    clean = rows.where(F.col("text").isNull()).select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("sha").alias("kept_sha256"))
    cut = (rows.where(F.col("text").isNotNull()).select("doc_id", "n_words", "text").join(gone, "doc_id", "left")
           .mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"))
    return clean.unionByName(cut).groupBy("doc_id").agg(*(F.min(c).alias(c) for c in ("n_words", "n_removed", "kept_sha256")))


FIELDS = ["doc_id", "n_words", "sha", "text", "part", "keys", "owners", "places", "flags"]
