"""Removed repeats against a plain search over all windows."""

import hashlib
import random
import re

from quarry.llm import repeats


def plain(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.without_repeats(df).collect()}


def test_removal_equals_plain_search(docs_of, documents):
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "c", "Dd", "é", "f g", "h,"])
    passages = [[word() for _ in range(rng.randrange(11, 60))] for _ in range(20)]
    texts = [None, "", " \t ", "a " * 12, "a " * 13, "a " * 14, "a " * 40, "b c " * 30, "\x1c x" * 20, "\x1c x" * 20]
    for _ in range(300):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [word() + word() for _ in range(rng.randrange(20))] for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(w for p in parts for w in p))
    texts += [texts[-1]] * 4 + ["long " * 30_000 + texts[-2]]
    assert found(docs_of(texts)) == plain(dict(enumerate(texts)))
    real = {r.doc_id: r.text for r in documents.collect()}
    assert found(documents) == plain(real)
    assert found(docs_of(texts).limit(0)) == {}
