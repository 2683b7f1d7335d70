"""Groups of similar texts against comparing all pairs."""

import random
import re

from quarry.llm import jaccard


def groups(texts):
    """n_shingles and smallest reachable id by comparing every pair."""
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders, parent = {}, {i: i for i in sets}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 75 * (len(s) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng, words, share):
    return [rng.choice("pqrs") * 3 if rng.random() < share else w for w in words]


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_groups(df).collect()}


def test_groups_equal_all_pairs(docs_of, documents):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    base, passage = [word() for _ in range(120)], [word() for _ in range(60)]
    texts = [None, "", " \n", "one two", "ONE two", "one two three", "a b c d e", "A b c d e", "a " * 50, "a " * 70]
    texts += [" ".join(edited(rng, base, rng.choice([0.01, 0.02, 0.03, 0.04]))) for _ in range(250)]
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(0, 60))]) for _ in range(150)]
    for _ in range(30):
        chain = [word() for _ in range(80)]
        for _ in range(5):
            texts.append(" ".join(chain))
            chain = chain[4:] + [word() for _ in range(4)]
    texts += [" ".join(base)] * 5 + ["word " * 30_000]
    rng.shuffle(texts)
    assert found(docs_of(texts)) == groups(dict(enumerate(texts)))
    assert found(documents) == groups({r.doc_id: r.text for r in documents.collect()})
    assert found(docs_of(texts).limit(0)) == {}


def test_form_letters_that_are_not_similar_are_not_paired(spark, docs_of, monkeypatch):
    # made-up letters: 120 common words and 24 of their own, in the middle, give a similarity of 0.68
    compared = []
    real = jaccard.enough_in_common
    monkeypatch.setattr(jaccard, "enough_in_common", lambda pairs, prefixes: compared.append(pairs.count()) or real(pairs, prefixes))
    form = [f"form{k}" for k in range(120)]
    letters = [" ".join(form[:60] + [f"own{i}x{k}" for k in range(24)] + form[60:]) for i in range(1500)]
    near = [" ".join(form[:60] + [f"own{i}x{k}" for k in range(24)] + form[60:-1]) for i in range(5)]  # these have a copy
    got = found(docs_of(letters + near))
    assert [got[1500 + i][1] for i in range(5)] == list(range(5))
    assert len({c for _, c in got.values()}) == 1500
    assert sum(compared) < 20 * len(letters)
