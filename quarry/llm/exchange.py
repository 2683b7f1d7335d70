"""Finding keys that several owners hold, with packed arrays instead of a row per key.

Each task sorts the 64-bit keys of a slice of rows and packs them by key range; one group per range
then sees every slice. A key that a slice holds several times is sent on once, so a key that a
third of all rows share costs a range no more than an entry per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KEYS_PER_RANGE = 1 << 18
PACKED = "part bigint, keys binary, owners binary, places binary, flags binary"
NAMES = ["part", "keys", "owners", "places", "flags"]
TYPES = (np.uint64, np.int64, np.int64, np.uint8)


def ranges_for(total: float) -> int:
    """Number of key ranges for about ``total`` keys."""
    return max(1, int(total // KEYS_PER_RANGE) + 1)


def planes(values: np.ndarray) -> bytes:
    """The first byte of every value, then every second byte and so on, which compresses better."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _runs(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For sorted keys: where each begins, its number per entry, its smallest owner, and if it has others."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    least = np.minimum.reduceat(owners, starts)
    return starts, run, least, np.bincount(run, owners != least[run], len(starts)) > 0


def pack(keys: np.ndarray, owners: np.ndarray, places: np.ndarray, parts: int, later: bool = False) -> Iterator[pa.RecordBatch]:
    """Rows for ``shared_keys``: entries to compare by key range, and entries that are settled here.

    ``flags`` is 0 for an entry that waits for an answer and 1 for one that only tells others.
    """
    if not len(keys):
        return
    order = np.argsort(keys)
    keys, owners, places = keys[order], owners[order], places[order]
    starts, run, least, several = _runs(keys, owners)
    settled = owners > least[run] if later else several[run]
    asks = ~settled
    flags = np.zeros(len(keys), np.uint8)
    if not later:
        asks[starts] = True
        flags[settled] = 1
    spread = parts + int(keys[0] % np.uint64(parts))
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)[asks]
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(part) != 0)), len(part))
    columns = [pa.array([*part[cuts[:-1]], spread], pa.int64())]
    for values, rest in ((keys, keys), (owners, owners), (places, places), (flags, np.zeros(len(keys), np.uint8))):
        sent = values[asks]
        columns.append(pa.array([*(planes(sent[a:b]) for a, b in zip(cuts, cuts[1:])), planes(rest[settled])], pa.binary()))
    yield pa.RecordBatch.from_arrays(columns, NAMES)


def shared_keys(packed: DataFrame, parts: int, later: bool = False) -> DataFrame:
    """(key, owner, place) of every entry whose key has another owner as well; with ``later``, a smaller one.

    ``packed`` must come from ``pack`` with the same ``parts`` and ``later``.
    """

    def merge(table: pa.Table) -> pa.Table:
        keys, owners, places, flags = (np.concatenate([from_planes(x, t) for x in table.column(n).to_pylist()]) for n, t in zip(NAMES[1:], TYPES))
        if table.column("part")[0].as_py() < parts and len(keys):
            order = np.argsort(keys)
            keys, owners, places, flags = keys[order], owners[order], places[order], flags[order]
            starts, run, least, several = _runs(keys, owners)
            told = several | (np.bincount(run, flags, len(starts)) > 0)
            keep = owners > least[run] if later else told[run] & (flags == 0)
            keys, owners, places = keys[keep], owners[keep], places[keep]
        return pa.table([pa.array(keys.view(np.int64)), pa.array(owners), pa.array(places)], ["key", "owner", "place"])

    return packed.groupBy("part").applyInArrow(merge, "key bigint, owner bigint, place bigint")
