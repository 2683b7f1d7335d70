"""Piece ids against the SentencePiece library, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from quarry.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces.load(MODEL)


def encoded(vocabulary, texts):
    ids, counts = pieces.encode_texts(vocabulary, pa.array(texts, pa.string()))
    assert [t.decode() for t in pieces.decode_ids(vocabulary, ids, counts)] == [t or "" for t in texts]
    ends = counts.cumsum()
    return [ids[e - n:e].tolist() for e, n in zip(ends, counts)]


def test_ids_equal_the_library(vocabulary, documents):
    rng = random.Random(5)
    texts = ["", " ", "  ", "a", " a", "a ", "Hello  world\n é ☃ x", "☃☃", "\0\1 \0", "日本語の文章。漢字", "🙂 😀🙂", "\U0010ffffab\U0010ffff", "<s> <0x0A> <unk>",
             "a" * 300, "7" * 3000, *(" " * n + "x" for n in range(2, 70)), *(" " * n + "☃" for n in range(2, 40)), "same", "same"]
    texts += ["".join(rng.choices("aeinrst hoäéñ,.\n1-", k=rng.randrange(60))) for _ in range(3000)]
    texts += [r.text for r in documents.collect() if r.text]
    model = SentencePieceProcessor(model_file=MODEL)
    for text, own in zip(texts, encoded(vocabulary, texts)):
        assert own == model.encode(text), text[:80]


def test_table_job(vocabulary, docs_of):
    texts = [None, "", "a ▁ b", "▁▁", "word " * 40_000]
    rows = {r.doc_id: r for r in pieces.encode(docs_of(texts), vocabulary).collect()}
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in rows.values()) and len(rows) == len(texts)
    assert rows[0].n_tokens == rows[1].n_tokens == 0 and rows[4].n_tokens == 40_001
    assert pieces.encode(docs_of(texts).limit(0), vocabulary).count() == 0


def test_stored_ids_turn_back_into_texts(spark, vocabulary, documents, docs_of, tmp_path):
    odd = docs_of(["", " a  b ", "a ▁ b", "日本語 🙂\n\0", "<s> <0x0A>", "word " * 40_000]).select("doc_id", "text")
    docs = documents.select("doc_id", "text").where("text is not null").unionByName(odd)
    pieces.encode(docs, vocabulary).write.parquet(f"{tmp_path}/tokens")
    back = pieces.decode(spark.read.parquet(f"{tmp_path}/tokens"), vocabulary)
    assert back.columns == ["doc_id", "text"] and back.count() == docs.count() > 6
    assert back.exceptAll(docs).count() == 0


def test_other_ids_decode_as_in_the_library(spark, vocabulary):
    model = SentencePieceProcessor(model_file=MODEL)
    ids = model.encode("Hello to you")
    rows = [[1, *ids, 2], ids[1:], [*ids, 0, *ids], [*ids, 1, *ids], [], None]
    tokens = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, token_ids array<int>")
    assert {r.doc_id: r.text for r in pieces.decode(tokens, vocabulary).collect()} == {i: None if r is None else model.decode(r) for i, r in enumerate(rows)}
    for wrong in (-1, len(vocabulary.names), None):
        with pytest.raises(Exception, match="token ids must be"):
            pieces.decode(spark.createDataFrame([(1, [5, wrong])], tokens.schema), vocabulary).collect()


def test_remembered_segments_do_not_change_ids(vocabulary, documents, monkeypatch):
    batches = [pa.array([r.text for r in documents.limit(300).collect()][i::4], pa.string()) for i in range(4)]
    alone = [pieces.encode_texts(vocabulary, b)[0].tolist() for b in batches]
    for size in (0, 500, 10**6):
        monkeypatch.setattr(pieces, "REMEMBERED", size)
        known = {}
        assert [pieces.encode_texts(vocabulary, b, known)[0].tolist() for b in batches] == alone
