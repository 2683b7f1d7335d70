"""Differences between sources against a plain count of every term, on made-up rows and the odd table."""

import re
from collections import Counter, defaultdict

from quarry.llm import divergence, queries


def audited(rows):
    """All result rows, from (lang, source, text) rows."""
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(words)
        seen[lang].update(set(words))
    out = set()
    for lang in {g[0] for g in counts}:
        terms = [t for t, n in seen[lang].items() if n >= 3]
        groups = {s: c for (own, s), c in counts.items() if own == lang}
        whole = sum(groups.values(), Counter())
        share = lambda c, n: {t: 1 + 10**9 * (c[t] + 1) // n for t in terms}
        total = lambda c: sum(c[t] for t in terms) + len(terms)
        p, q = {s: share(c, total(c)) for s, c in groups.items()}, share(whole, total(whole))
        for s in groups:
            pair = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o) for o in groups if o != s]
            term = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in terms if groups[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pair, None), ("term", term, 200)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, r) for r, (value, item) in enumerate(ranked, 1)}
    return out


def test_audit_equals_plain_counts(spark, odd):
    words = ["Apple", "apple's", "über", "Über", "x1y", "中文", "a" * 3000, "the", "THE"]
    rows = [("en", f"s{i % 3}", " ".join(words[j % 9] for j in range(i % 11)) + " the" * (i % 5)) for i in range(60)]
    rows += [(None, None, None), (None, "s", "word"), ("fr", "a", "un deux"), ("fr", "b", "un"), ("fr", None, "\x00,;"), ("de", "only", "ein ein"), ("de", "only", "ein"), ("de", "only", "ein")]
    make = lambda rows: spark.createDataFrame([(*r, None) for r in rows], "lang string, source string, text string, term string").repartition(4)
    got = [tuple(r) for r in divergence.audit_sources(make(rows)).collect()]
    assert set(got) == audited(rows) and len(got) == len(set(got))
    assert divergence.audit_sources(make(rows[:1]).limit(0)).count() == 0

    table = spark.read.parquet(f"{odd}/documents.parquet")
    got = [tuple(r) for r in queries.source_divergence(spark, odd).collect()]
    assert set(got) == audited(tuple(r) for r in table.select("lang", "source", "text").collect()) and len(got) == len(set(got))


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts = [0, 1, 10**12, 9 * 10**14]
    assert divergence.shares(np.array(counts), np.array([9 * 10**14 + 5] * 4)).tolist() == [1 + 10**9 * (n + 1) // (9 * 10**14 + 5) for n in counts]
