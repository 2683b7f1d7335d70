"""Words and word-sequence hashes of Arrow text columns, vectorised per batch.

A word is a maximal run of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACES = " \t\n\v\f\r"
SIGNS = re.compile(r"^[\W_]+|[\W_]+$")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 8 << 20  # where texts of one slice are combined, so that larger slices mean less to shuffle
SMALL_SLICE_BYTES = 2 << 20  # where each text stands alone


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices holding at most ``limit`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()  # reused workers would hold it through later stages


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text (null: none)."""
    trimmed = pc.ascii_trim(pc.fill_null(texts, ""), SPACES)
    lists = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
        counts[empty] = 0
    return flat, counts


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word; each distinct word of the batch is hashed once."""
    coded = words.dictionary_encode()
    if not len(coded):
        return np.empty(0, np.uint64)
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words starting at each position that has so many words left."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= MULTIPLIER
        total += hashes[k:k + n]
    return mix(total)


def owners(counts: np.ndarray) -> np.ndarray:
    """For every word of a batch, the index of its text."""
    return np.repeat(np.arange(len(counts)), counts)


def plain_words(words: pa.Array) -> tuple[np.ndarray, list[str]]:
    """For every word the index of its plain form, and the plain forms: lower case, without signs at the ends."""
    coded = words.dictionary_encode()
    distinct = [w.lower() if w.isalnum() else SIGNS.sub("", w.lower()) for w in coded.dictionary.to_pylist()]
    return coded.indices.to_numpy(), distinct
