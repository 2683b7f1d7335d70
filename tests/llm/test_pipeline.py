"""The operators that judge documents, on held-out and made-up rows, and the whole pipeline."""

import random

import numpy as np

import corpus_pipeline
from quarry.llm import decontaminate, secrets, toxicity


def test_chain_holds_on_documents_it_has_not_seen(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    chain = toxicity.fit_chain(docs, labels.where("doc_id % 3 > 0"), ("quality", "toxic"))
    rest = toxicity.classify(docs, chain, ("quality", "toxic")).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    toxic = [r for r in rest if r.toxic]
    assert sum(r.is_toxic for r in toxic) >= 0.9 * len(toxic) > 50
    assert sum(r.is_toxic for r in rest if not r.toxic) <= 0.01 * len(rest)


def test_chain_on_odd_rows(spark, docs_of):
    docs = docs_of([None, "", "x " * 40_000, "x", "x"]).withColumnRenamed("key", "toxic")
    labels = spark.createDataFrame([(0, 1), (None, 1), (3, None)], "doc_id bigint, toxic int")
    out = toxicity.classify(docs, toxicity.fit_chain(docs, labels, ("toxic",)), ("toxic",))
    assert out.count() == 5 and out.where("is_toxic").count() == 0
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)], "doc_id bigint, toxic int")
    out = toxicity.classify(docs, toxicity.fit_chain(docs, labels, ("toxic",)), ("toxic",))
    assert out.count() == 5 and out.where("is_toxic is null").count() == 0


def score(item, window):
    """Smith-Waterman, cell by cell."""
    best, last = 0, [0] * (len(window) + 1)
    for a in item:
        row = [0]
        for k, b in enumerate(window):
            row.append(max(0, last[k] + (2 if a == b else -1), last[k + 1] - 1, row[-1] - 1))
        best, last = max([best, *row]), row
    return best


def test_alignment_equals_the_plain_recursion():
    rng = np.random.default_rng(6)
    items, windows = rng.integers(1, 5, (50, 9)).astype(np.uint64), rng.integers(1, 5, (50, 17)).astype(np.uint64)
    items[::3, 6:] = 0
    plain = [score([x for x in i if x], list(w)) for i, w in zip(items, windows)]
    assert decontaminate.align(items, windows).tolist() == plain


def test_benchmark_copies_are_found_when_edited(spark, docs_of):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [[word() for _ in range(30)] for _ in range(20)]
    texts, true = [None, "", "of the and " * 300], set()
    for i in range(200):
        text = [word() for _ in range(rng.randrange(80))]
        if i % 2:
            own = [word() if rng.random() < 0.15 else w for w in items[i % 20] if rng.random() > 0.05]
            text[len(text) // 2:len(text) // 2] = own
            true.add((len(texts), i % 20))
        texts.append(" ".join(w.upper() + "," if i % 3 else w for w in text))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(50, None), (51, ""), (52, "one two")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_copies(docs_of(texts), benchmark).collect()}
    assert got <= true and len(got) >= 0.95 * len(true)
    assert decontaminate.find_copies(docs_of(texts), benchmark.limit(0)).count() == 0


def test_edited_copies_are_found_however_many_texts_share_them(spark, docs_of):
    # made-up words; with every fourth one replaced, no run of the item is longer than three words
    item, others = [f"w{k}" for k in range(40)], [f"v{k}" for k in range(40)]
    edited = " ".join(w if k % 4 < 3 else f"x{k}" for k, w in enumerate(item))
    texts = [f"a{i} b{i} {edited} c{i}" for i in range(100)] + [f"a{i} {' '.join(others[:3])} b{i} c{i}" for i in range(100)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(others))], "item_id bigint, text string")
    got = decontaminate.find_copies(docs_of(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, 1) for i in range(100)]


def test_secrets_are_blanked_out(docs_of):
    # made-up credentials; the two kinds overlap in the second text
    texts = [None, "a token=abcdef b", "é password=" + "0f" * 12 + " é"]
    docs = docs_of(texts)
    rows = {r.doc_id: r.text for r in docs.withColumn("text", secrets.redact_secrets(docs.text)).collect()}
    assert rows == {0: None, 1: "a [SECRET] b", 2: "é [SECRET] é"}


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, odd)
        assert docs.columns == before.columns
        assert docs.count() >= 0.7 * before.count(), name
    last = corpus_pipeline.run(spark, odd)
    assert last.count() == docs.count() and last.where("not restored").count() == 0
