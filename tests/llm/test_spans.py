"""Secrets and personal data against plain searches with the stated patterns. All credentials,
numbers and addresses here are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from quarry.llm import personal, secrets, tagger

SECRET_PATTERNS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits_of(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits_of(m)) <= 15),
}
TEXTS = [
    None, "", " ", "password=abc12", "PassWord = 'abc123' and secret:x api_key=\"q.w-e/r\"", "token: tokentoken=abcdefgh",
    "ſecret=abcdefgh toKen=abcdefgh", "AKIA" + "A1" * 8, "AKIA" + "A" * 15, "ab12" * 6, "ab12" * 5 + "ab1", "é\U0001F600 " + "0f" * 12,
    "a@b@c.de x.y@z a@b.c@d.e @b.c@d.e a@b..c", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.256 01.002.3.255 1.2.3",
    "4111 1111-1111 1111 and 4111111111111112 and 41111111111111111111", "+1 (234) 567-8901 +12345 +1.2.3.4.5.6.7.8.9.0 ++1 234567 8901) ",
    "٤111111111111111", "7" * 5000, "word " * 30000 + "me@mail.example.com", "a" * 3000, "me@mail.example.com", "me@mail.example.com",
]


def expected(text, patterns):
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in patterns.items() for m in re.finditer(pattern, text or "") if good(m)]


def check(rows, texts, patterns):
    order = list(patterns)
    assert len(rows) == len(texts)
    for row in rows:
        spans = expected(texts[row.doc_id], patterns)
        joined = ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], order.index(x[0]))))
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (texts[row.doc_id] or "")[:80]
        assert [row[f"n_{k}"] for k in order] == [sum(s[0] == k for s in spans) for k in order]
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))


@pytest.mark.parametrize("report, patterns", [(secrets.secret_report, SECRET_PATTERNS), (personal.personal_report, PERSONAL_PATTERNS)])
def test_reports_equal_plain_searches(docs_of, documents, report, patterns):
    check(report(docs_of(TEXTS)).collect(), TEXTS, patterns)
    check(report(documents).collect(), {r.doc_id: r.text for r in documents.collect()}, patterns)
    assert report(docs_of(TEXTS).limit(0)).count() == 0


def test_trigram_queries_hold_for_every_match():
    assert secrets.trigram_query(r"AKIA[A-Z0-9]+") == [("aki", "kia")]
    assert secrets.trigram_query("[0-9a-f]+") is None
    assert secrets.trigram_query("ab|xyzw") is None
    for rule in secrets.RULES:
        for text in filter(None, TEXTS):
            for m in re.finditer(rule.pattern, text, re.ASCII):
                query = secrets.trigram_query(rule.pattern)
                assert query is None or any(all(g in m[0].lower() for g in grams) for grams in query)


def test_more_rules_add_spans(docs_of):
    text = "key -----BEGIN RSA PRIVATE KEY----- and ghp_" + "Z" * 36
    row = secrets.secret_report(docs_of([text])).first()
    assert row.spans == "private_key:4:35,github:40:80" and row.n_hex == 0


def test_tagger_learns_spans_and_adds_broken_ones(docs_of):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    number = lambda sep: "+1" + sep + sep.join(str(rng.integers(100, 999)) for _ in range(2)) + sep + str(rng.integers(1000, 9999))
    texts = [f"{word()} {word()} {number(' ') if i % 2 else rng.integers(1, 99)} {word()}" for i in range(400)]
    labelled = personal.labelled_sample(docs_of(texts))
    model = personal.fit_tagger(labelled)
    held_out = [f"{word()} {word()} {word()} {number(' ')} {word()}" for _ in range(100)]
    right = sum(("phone", t.index("+"), t.rindex(" ")) in found for t, found in zip(held_out, personal.tagged_spans(model, held_out)))
    assert right >= 95
    assert personal.fit_tagger(labelled.limit(0)) is None


def test_short_broken_addresses_are_added(docs_of):
    rng = np.random.default_rng(2)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    address = lambda: ".".join(str(rng.integers(0, 10 ** rng.integers(1, 3))) for _ in range(4))
    texts = [f"{word()} {word()} {address() if i % 2 else rng.integers(1, 99)} {word()}" for i in range(400)]
    model = personal.fit_tagger(personal.labelled_sample(docs_of(texts)))
    broken = [f"{word()} {word()} 10.0.0 .{i} {word()}" for i in range(10)]
    found = [r.spans for r in personal.find_personal_data(docs_of(broken), model).collect()]
    assert sum(any(s.kind == "ip_like" for s in spans) for spans in found) >= 8
    assert personal._added("call 555 123", [], [("phone", 5, 12)]) == []


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(0)
    codes, tags = rng.integers(0, 100, (6, 3)), rng.integers(0, 3, (6, 3))
    emit, step = rng.normal(size=(6, 3, 3)), rng.normal(size=(3, 3))

    def loss(emit, step):
        total = emit[0]
        for t in range(1, 6):
            total = np.log(np.exp(total[:, :, None] + step).sum(axis=1)) + emit[t]
        own = sum(emit[t, np.arange(3), tags[t]] for t in range(6)) + sum(step[tags[t], tags[t + 1]] for t in range(5))
        return (np.log(np.exp(total).sum(axis=1)) - own).sum()

    of_emit, of_step = tagger._crf_slopes(emit, step, tags)
    moved, moved_step = emit.copy(), step.copy()
    moved[2, 1, 0] += 1e-5
    moved_step[1, 2] += 1e-5
    assert abs((loss(moved, step) - loss(emit, step)) / 1e-5 - of_emit[2, 1, 0]) < 1e-3
    assert abs((loss(emit, moved_step) - loss(emit, step)) / 1e-5 - of_step[1, 2]) < 1e-3
