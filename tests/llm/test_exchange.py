"""Shared keys against a plain count, with slices in which nothing or everything is shared."""

import numpy as np
import pytest

from quarry.llm.exchange import PACKED, pack, shared_keys


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("parts", [1, 7])
def test_shared_keys(spark, later, parts):
    rng = np.random.default_rng(9)
    slices = [[], [(1, 1, 0)], [(k, 2, k) for k in range(50)], [(5, o, 0) for o in range(10, 40)], [(99, 60, p) for p in range(5)]]
    slices += [[(int(k), int(o), int(p)) for k, o, p in zip(rng.integers(0, 400, 60), rng.integers(100 * i, 100 * i + 20, 60), rng.integers(0, 9, 60))] for i in range(1, 6)]
    wide = lambda k: (k * 0x9E3779B97F4A7C15) % 2**64
    rows = []
    for own in slices:
        columns = [np.array([x[i] for x in own], np.int64) for i in range(3)]
        keys = np.array([wide(x[0]) for x in own], np.uint64)
        rows += [r for b in pack(keys, columns[1], columns[2], parts, later) for r in b.to_pylist()]
    packed = spark.createDataFrame([tuple(r.values()) for r in rows], PACKED)
    got = sorted((r.key % 2**64, r.owner, r.place) for r in shared_keys(packed, parts, later).collect())
    entries = [x for own in slices for x in own]
    holders = {}
    for k, o, _ in entries:
        holders.setdefault(k, set()).add(o)
    assert got == sorted((wide(k), o, p) for k, o, p in entries if (min(holders[k]) < o if later else len(holders[k]) > 1))
