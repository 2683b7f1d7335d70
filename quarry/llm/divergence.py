"""How the sources of each language differ in the words they use, from bitmaps of words by count.

The terms of a language are numbered and split into words of 64 bits. For each source and number of
occurrences, one bitmap marks the terms that occur so often there. Two sources and two counts share
as many terms as the AND of their bitmaps has bits, so the difference of two sources needs one
formula per pair of counts, not per term. Terms that a source lacks are the complement of the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import owners, split_words, text_slices
from quarry.session import stored

SCALE = 1_000_000_000
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BITS = 64
CELLS = 1 << 21  # pairs of bitmaps compared at once
ONLY_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def letters(texts: pa.Array) -> pa.Array:
    """The texts with ASCII letters in lower case and every other ASCII character as a space."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(texts.buffers()[2] or b"")[ends[0]:ends[-1]]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(bytes(raw).translate(ONLY_LETTERS)))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in each source, and documents that have it.

    Every source also has a row with a null term, so that sources without terms are known.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, counts = split_words(letters(part.column("text")))
                words = words.dictionary_encode()
                size = len(words.dictionary) + 1
                pairs = pa.table([part.column("lang"), part.column("source")], ["lang", "source"])
                names = pairs.group_by(["lang", "source"]).aggregate([])
                joined = lambda t: pc.binary_join_element_wise(t["lang"].cast(pa.binary()), t["source"].cast(pa.binary()), b"\xff")
                group = pc.index_in(joined(pairs), joined(names)).to_numpy().astype(np.int64)
                # one key per document and term, then one per source and term
                key, n = np.unique(owners(counts) * size + words.indices.to_numpy(), return_counts=True)
                key = np.concatenate([group[key // size] * size + key % size, np.arange(names.num_rows) * size + size - 1])
                order = np.argsort(key, kind="stable")
                key, n = key[order], np.append(n, np.zeros(names.num_rows, int))[order]
                first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                source, term = np.divmod(key[first], size)
                named = names.take(pa.array(source)).combine_chunks().to_batches()[0]
                yield pa.RecordBatch.from_arrays(
                    [named.column("lang"), named.column("source"), words.dictionary.take(pa.array(term, mask=term == size - 1)),
                     pa.array(np.add.reduceat(n, first)), pa.array(np.diff(np.append(first, len(key))))], ["lang", "source", "term", "n", "docs"])

    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = text.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / total), exact for any count."""
    return F.lit(1) + F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)"), total.cast("decimal(19,0)"))


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Like ``share`` for arrays, by long division, as the product may not fit in 64 bits."""
    out, rest = np.zeros(len(n), np.int64), n + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


def count_bitmaps(terms: DataFrame) -> DataFrame:
    """(lang, terms, sources, counts, bits): for up to 64 terms of a language, a bitmap per source and count.

    ``terms`` has a row per term with its ``uses``, an array of (source, n). Terms of similar frequency
    get neighbouring numbers, as they share counts.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses, lang = batch.column("uses"), batch.column("lang").dictionary_encode()
            code = lang.indices.to_numpy()
            first = np.maximum.accumulate(np.where(np.append(True, code[1:] != code[:-1]), np.arange(len(code)), 0))
            number = np.arange(len(code)) - first  # terms come sorted by language
            starts = np.flatnonzero(number % BITS == 0)
            block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(code))))
            term = owners(pc.list_value_length(uses).to_numpy())
            flat = uses.flatten()
            source, n = flat.field("source").dictionary_encode(), flat.field("n").to_numpy()
            own = source.indices.to_numpy()
            order = np.lexsort((n, own, block[term]))
            keys = np.stack([block[term], own, n])[:, order]
            new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            bits = np.bitwise_or.reduceat(np.uint64(1) << (number[term] % BITS).astype(np.uint64)[order], new)
            offsets = pa.array(np.searchsorted(keys[0, new], np.arange(len(starts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, x) for x in (source.dictionary.take(pa.array(keys[1, new])), pa.array(keys[2, new]), pa.array(bits.view(np.int64)))]
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(starts)), pa.array(np.bincount(block)), *lists],
                                             ["lang", "terms", "sources", "counts", "bits"])

    ordered = terms.select("lang", "n", "uses").sortWithinPartitions("lang", "n").select("lang", "uses")
    return ordered.mapInArrow(build, "lang string, terms bigint, sources array<string>, counts array<bigint>, bits array<bigint>")


def pair_sums(terms: int, own: np.ndarray, n: np.ndarray, bits: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sum of (p - q) ** 2 // q over the terms of one block, for every source (p) and every other one (q)."""
    size = len(totals)
    mask = np.uint64(2 ** terms - 1)
    seen = np.zeros(size, np.uint64)
    np.bitwise_or.at(seen, own, bits)
    own, n, bits = np.append(own, np.arange(size)), np.append(n, np.zeros(size, np.int64)), np.append(bits, ~seen & mask)
    has = bits != 0
    own, bits, p = own[has], bits[has], shares(n[has], totals[own[has]])
    out = np.zeros((size, size), np.int64)
    step = max(1, CELLS // max(1, len(own)))
    for at in range(0, len(own), step):
        joint = np.bitwise_count(bits[at:at + step, None] & bits)
        a, b = np.nonzero(joint)
        d, q = p[at + a] - p[b], p[b]
        np.add.at(out, (own[at + a], own[b]), d * d // q * joint[a, b])
    return out


def source_differences(bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language.

    ``groups`` has per language its ``names`` of sources in ascending order and their ``totals``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, tuple[pa.Array, np.ndarray]] = {}
            for i in range(batch.num_rows):
                get = lambda name: batch.column(name)[i].values
                lang, names, totals = batch.column("lang")[i].as_py(), get("names"), get("totals").to_numpy()
                own = pc.index_in(get("sources"), names).to_numpy().astype(np.int64)
                new = pair_sums(batch.column("terms")[i].as_py(), own, get("counts").to_numpy(), get("bits").to_numpy().view(np.uint64), totals)
                sums[lang] = (names, sums[lang][1] + new if lang in sums else new)
            for lang, (names, value) in sums.items():
                a, b = np.nonzero(~np.eye(len(names), dtype=bool))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value[a, b])],
                                                 ["lang", "source", "item", "value"])

    no_terms = groups.selectExpr("lang", "0L AS terms", "cast(array() AS array<string>) AS sources", "cast(array() AS array<bigint>) AS counts", "cast(array() AS array<bigint>) AS bits")
    blocks = bitmaps.unionByName(no_terms).join(groups, "lang")
    found = blocks.mapInArrow(compare, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): how much sources differ, and which terms set each apart.

    Terms are runs of letters, with ASCII letters in lower case, that at least ``LEAST_DOCUMENTS``
    documents of the language have. With p the smoothed share of a term in a source, scaled to whole
    numbers, ``part`` "pair" sums (p - q) ** 2 // q over all terms for every other source's q, and
    "term" lists the ``TOP_TERMS`` terms that are most over-represented against the whole language.
    Nulls count as empty strings, rows that repeat as documents of their own. A language without such
    terms has differences of 0.
    """
    counts = stored(count_terms(docs), "term_counts")
    terms = stored(counts.where("term IS NOT NULL").groupBy("lang", "term")
                   .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
                   .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "terms")
    uses = terms.select("lang", "term", F.col("n").alias("all"), F.inline("uses"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("all"))
    used = uses.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    known = counts.where("term IS NULL").select("lang", "source")
    sources = stored(known.join(used, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", (F.coalesce("used", F.lit(0)) + F.coalesce("v", F.lit(0))).alias("total"), (F.col("all") + F.col("v")).alias("lang_total")), "sources")

    groups = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("own"))
    groups = stored(groups.select("lang", F.col("own.source").alias("names"), F.col("own.total").alias("totals")), "languages")
    pairs = source_differences(stored(count_bitmaps(terms), "count_bitmaps"), groups)

    shared = uses.join(sources, ["lang", "source"])
    p, q = share(F.col("n"), F.col("total")), share(F.col("all"), F.col("lang_total"))
    over = shared.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    over = over.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [found.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(order)) for part, found in (("pair", pairs), ("term", over))]
    return (ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))
            .select("lang", "source", "part", "item", "value", "rank"))
