"""Word pieces against the library, and packed sequences against their rules."""

import os
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import packing, queries, wordbpe


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_library(vocabulary, library):
    rng = np.random.default_rng(2)
    signs = list("abS' ’'ésİΣſ≠́.,-1٢中\t\x00\x1c   st'RE'll|<>")
    texts = ["", "don't 'tis it'S ,'s", "<|endoftext|>"] + ["".join(rng.choice(signs, rng.integers(0, 15))) for _ in range(5000)]
    pieces = wordbpe.vocabulary(open(vocabulary, encoding="utf-8").read())
    ids, counts = pieces.encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library(texts)


def check_sequences(pieces, documents, size):
    """Every token of ``documents`` once, no gaps, little padding. ``pieces``: (doc, start, ids, sequence, offset)."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, ids, sequence, offset in pieces:
        assert ids
        by_doc[doc].append((start, ids))
        by_sequence[sequence].append((offset, len(ids)))
    assert {d: [i for _, ids in sorted(p) for i in ids] for d, p in by_doc.items()} == documents
    assert all(s == sum(len(ids) for _, ids in sorted(p)[:i]) for p in by_doc.values() for i, (s, _) in enumerate(sorted(p)))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= size and (size - total <= packing.CUT_PRICE or total & (total - 1) == 0)
    return len(by_sequence)


@pytest.mark.parametrize("lengths", [[5], [3000], [64, 128], [1100] * 300, [1024] * 99 + [3], list(range(1, 600)), [7] * 6000 + list(range(1, 5000, 61))])
def test_sequences_hold_every_token_once(spark, lengths):
    documents = {i: list(range(i, i + n)) for i, n in enumerate(lengths)}
    rows = [(i, np.array(ids, "<u4").tobytes(), 0, "x") for i, ids in documents.items()] + [(-1, b"", 0, "x"), (-2, None, 0, "x")]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id bigint, ids binary, rank int, length string").repartition(3), 2048).collect()
    found = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.sequence_id, r.offset) for r in packed]
    check_sequences(found, documents, 2048)
    assert all(r.doc_tokens == lengths[r.doc_id] for r in packed)


def test_few_documents_are_cut(spark):
    lengths = np.random.default_rng(5).integers(1, 2048, 8000)
    plan = packing.plan_sequences(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)))), 2048)
    assert plan.ends[-1] < 0.4 * lengths.sum()


def test_cutting_ids_holds_no_memory():
    rows = [np.arange(n, dtype="<u4").tobytes() for n in (9, 5000, 0, 3000)]
    ids, tokens = pa.array(rows, pa.binary())[1:], np.array([2048, 2048, 904, 2048, 952])
    assert packing.cut_ids(ids, tokens).to_pylist() == [rows[1][:8192], rows[1][8192:16384], rows[1][16384:], rows[3][:8192], rows[3][8192:]]
    tracemalloc.start()
    for _ in range(100):
        packing.cut_ids(ids, tokens)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50_000


def test_empty_table_gives_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, ids binary")).count() == 0


def test_packed_documents(spark, odd, library):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    ids = dict(zip((r.doc_id for r in rows), (x + [1] for x in library([r.text or "" for r in rows]))))
    out = queries.packed_sequences(spark, odd).collect()
    assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()) for r in out)
    check_sequences([(r.doc_id, r.start, ids[r.doc_id][r.start:r.start + r.length], r.sequence_id, r.offset) for r in out], ids, 2048)
