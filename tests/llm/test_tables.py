"""Vector search, web archive and chat texts against plain versions on made-up rows and the odd tables."""

import base64
import hashlib
import math

import numpy as np

from quarry.llm import chat, queries, topk, warc


def best(rows, k):
    """The k best partners of every query id, by multiplying everything out."""
    good = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in good if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out |= {(q, r): (i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, vector array<float>").repartition(3)
    df = df.select("id", topk.whole_numbers(df.vector).alias("vector"))
    return {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(df.where("id % 50 = 0"), df, 5).collect()}


def test_search_equals_all_products(spark, odd):
    rng = np.random.default_rng(3)
    near = rng.normal(size=8)
    rows = [(i, (rng.normal(size=8) * 10 ** rng.uniform(-1, 1) if i % 3 else near * i / 300).astype(np.float32).tolist()) for i in range(1, 900)]
    rows += [(900, [0.0] * 8), (901, None), (902, [None] * 8), (903, [math.nan] * 8), (904, [math.inf] * 8), (905, rows[5][1]), (905, rows[5][1]), (950, [1.0]), (1000, []), (1001, [])]
    assert found(spark, rows) == best(rows, 5)
    assert found(spark, rows[49:52]) == best(rows[49:52], 5) != {}
    assert found(spark, []) == {}
    real = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in queries.exact_top_vectors(spark, odd).collect()} == best(real, 5)


def test_search_skips_groups_of_short_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "GROUP", 100)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=8) * 1.01 ** i).tolist()) for i in range(1, 1001)]
    assert found(spark, rows) == best([(i, np.float32(v).tolist()) for i, v in rows], 5)
    df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    df = df.select("id", topk.whole_numbers(df.vector).alias("vector"))
    groups = topk.length_groups(df)
    blocks = topk.with_thresholds(df.where("id % 50 = 0"), groups, 5)
    assert groups.select("group").distinct().count() == 10
    assert topk.within_reach(blocks, groups).count() < 5 * blocks.count()
    plan = topk.top_k(df.where("id % 50 = 0"), df, 5)._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_archive_reads_back_every_page(spark, odd, tmp_path):
    pages = [(1, "http://a", "xé"), (2, None, None), (3, "u", ""), (4, "v", "xé"), (5, "w", "y" * 100_000), (9, "w", "xé"), (9, "w", "xé")]
    pages += [(10_000 + r.page_id, r.url, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id bigint, url string, html string, digest string").repartition(4)
    warc.write_archive(df, f"{tmp_path}/archive", "2024-01-01T00:00:00Z")
    records = warc.read_archive(spark, f"{tmp_path}/archive")
    got = sorted(tuple(r) for r in warc.archive_report(records).collect() for r in [[x if x is not None else -1 for x in r]])
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(i, largest.get(html or "", i))
    want = []
    for i, _, html in pages:
        body, response = (html or "").encode(), largest[html or ""] == i
        want.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if response else "revisit", -1 if response else largest[html or ""]))
    assert got == sorted(want)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == len(largest)
    for r in records.where("page_id <= 10").collect():
        fields, http, body = bytes(r.original).split(b"\r\n\r\n", 2)
        length = int(fields.split(b"Content-Length: ")[1])
        assert len(http) + 4 + len(body) - 4 == length and body.endswith(b"\r\n\r\n")
        assert r.record_type == "revisit" or body[:-4] == bytes(r.payload)


def test_chats_keep_only_maximal_conversations(spark, odd):
    # made-up turns: conversations 1 to 3 are snapshots of 4, 5 repeats 4, 6 branches off, 7 is long
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 4), (5, 4)) for t in range(n)]
    rows += [(4, 0, "user", "hi"), (6, 0, "user", "hi"), (6, 1, None, "other"), (None, 0, "user", "lost")]
    rows += [(c, t, "user", f"n{t}") for c, n in ((7, 200), (8, 64), (9, 130)) for t in range(n)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    out = {r.conv_id: r for r in chat.chat_texts(df).collect()}
    assert sorted(out) == [4, 6, 7]
    assert out[4].text == "".join(f"<|im_start|>{r}\n{t or ''}<|im_end|>\n" for r, t in talk)
    assert out[7].n_turns == 200
    assert out[7].text == "".join(f"<|im_start|>user\nn{t}<|im_end|>\n" for t in range(200))
    assert chat.chat_texts(df.limit(0)).count() == 0

    convs = {}
    for r in spark.read.parquet(f"{odd}/conversations.parquet").collect():
        if r.conv_id is not None:
            convs.setdefault(r.conv_id, set()).add((r.turn if r.turn is not None else -1, r.role or "\0", r.text or "\0"))
    ordered = {c: tuple(sorted(t)) for c, t in convs.items()}
    gone = {t[:n] for t in ordered.values() for n in range(1, len(t))}
    keep = {min(c for c, u in ordered.items() if u == t) for t in set(ordered.values()) - gone}
    assert {r.conv_id for r in queries.chat_training_texts(spark, odd).collect()} == keep
