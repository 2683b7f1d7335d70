"""Similarity join on word shingles, filtered under several global orders.

If two sets reach the similarity, any global order of tokens puts a common one among the first
quarter of both. The main order puts tokens that occur in few texts first, as estimated by a count
sketch over all texts, so these prefixes are mostly tokens that no other text has. Candidates from
it must also share prefix tokens under further random orders before their sets are compared.

The result is the groups that links form. Instead of all pairs within a group, members are first
compared with a central one; after that, only pairs across what are still different groups are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.exchange import PACKED, pack, ranges_for, shared_keys
from quarry.llm.words import SMALL_SLICE_BYTES, gram_hashes, mix, owners, split_words, text_slices, word_hashes
from quarry.session import stored

SHINGLE = 5
SLOTS = 1 << 20  # of the count sketch, whatever the size of the data
BLOCK = 1 << 14  # slots summed together
ORDERS = tuple(np.uint64(x) for x in (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F))  # odd factors that shuffle tokens

# Similarity of 3/4: 4 * common >= 3 * union.


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of all texts and the text of each, repeats included; a text of
    fewer than ``SHINGLE`` words is one shingle, and one without words has none."""
    words, counts = split_words(pc.ascii_lower(texts))
    hashes, owner = word_hashes(words), owners(counts)
    found = gram_hashes(hashes, SHINGLE)
    whole = np.flatnonzero(owner[:len(found)] == owner[len(hashes) - len(found):]) if len(found) else np.empty(0, int)
    tokens, of = found[whole], owner[whole]
    starts = np.cumsum(counts) - counts
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        if len(short):
            total = np.full(len(short), n, np.uint64)
            for k in range(n):
                total = mix(total ^ hashes[starts[short] + k])
            tokens, of = np.concatenate([tokens, total]), np.concatenate([of, short])
    return tokens, of


def ordered_sets(tokens: np.ndarray, of: np.ndarray, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens by text and then by the main order: token, text, place in its set; and set sizes."""
    rank = common[tokens >> np.uint64(44)].astype(np.uint64) << np.uint64(58) | tokens >> np.uint64(6)
    order = np.argsort(rank)
    order = order[np.argsort(of[order].astype(np.min_scalar_type(size)), kind="stable")]
    tokens, of = tokens[order], of[order]
    new = np.append(True, (tokens[1:] != tokens[:-1]) | (of[1:] != of[:-1]))[:len(tokens)]
    tokens, of = tokens[new], of[new]
    sizes = np.bincount(of, minlength=size)
    return tokens, of, np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of], sizes


def count_sketch(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Per slot the magnitude (power of two) of how many shingles fall into it, and their total."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in text_slices(batch, limit=SMALL_SLICE_BYTES):
                total += np.bincount((shingles(part.column("text"))[0] >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLOTS // BLOCK), pa.int32()), pa.array([b.tobytes() for b in total.reshape(-1, BLOCK)])], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts"))
        return pa.table([pa.array([table.column("block")[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["block", "counts"])

    rows = docs.select("text").mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(add, "block int, counts binary").collect()
    total = np.zeros((SLOTS // BLOCK, BLOCK), np.int64)
    for r in rows:
        total[r.block] = np.frombuffer(bytes(r["counts"]), np.int64)
    return np.log2(np.maximum(total.ravel(), 1)).astype(np.uint8), int(total.sum())


def describe_sets(docs: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """One pass over all texts: a row per text with size and digest of its set, and packed prefixes.

    Prefix places hold the place in the set and its size, 32 bits each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                tokens, of, place, sizes = ordered_sets(*shingles(part.column("text")), part.num_rows, common)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                digests = [hashlib.md5(tokens[e - n:e].tobytes()).digest() if n else None for e, n in zip(ends, sizes)]
                empty = pa.nulls(part.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                                  pa.nulls(part.num_rows, pa.int64()), empty, empty, empty, empty], FIELDS)
                _, first = np.unique(np.array([d or b"" for d in digests], "S16"), return_index=True)
                lead = np.zeros(part.num_rows, bool)
                lead[first] = True  # equal sets in a slice send one prefix
                keep = (place <= sizes[of] // 4) & lead[of]
                for packed in pack(tokens[keep], ids[of[keep]], place[keep] << 32 | sizes[of[keep]], parts):
                    none = [pa.nulls(packed.num_rows, t) for t in (pa.int64(), pa.int64(), pa.binary())]
                    yield pa.RecordBatch.from_arrays([*none, *packed.columns], FIELDS)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, n_shingles bigint, digest binary, {PACKED}")


FIELDS = ["doc_id", "n_shingles", "digest", "part", "keys", "owners", "places", "flags"]


def enough_in_common(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs with as many common tokens in both prefixes as similar sets of these sizes must have.

    Similar sets have at least ``alpha`` tokens in common, so at most ``size - alpha`` others stand
    before the common ones that begin each prefix of ``size / 4 + 1``.
    """
    side = lambda c: prefixes.select(F.col("doc").alias(c), F.col("keys").alias(f"keys_{c}"), F.col("size").alias(f"size_{c}"))
    alpha = F.ceil(3 * (F.col("size_a") + F.col("size_b")) / 7)
    least = F.least(*(F.floor(F.col(s) / 4) + 1 - F.col(s) + alpha for s in ("size_a", "size_b")))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(F.size(F.array_intersect("keys_a", "keys_b")) >= least).select("a", "b")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets share prefix tokens under every further order and are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.zeros(SLOTS, np.uint8)
        for batch in batches:
            for part in text_slices(batch, "text_a", SMALL_SLICE_BYTES):
                sides = [ordered_sets(*shingles(part.column(c)), part.num_rows, flat) for c in ("text_a", "text_b")]
                sets = [np.split(tokens, np.cumsum(sizes)[:-1]) for tokens, _, _, sizes in sides]
                keep = []
                for x, y in zip(*sets):
                    first = lambda s, factor: np.sort(s * factor)[:len(s) // 4 + 1]
                    passed = all(len(np.intersect1d(first(x, f), first(y, f), assume_unique=True)) for f in ORDERS)
                    common = len(np.intersect1d(x, y, assume_unique=True)) if passed else 0
                    keep.append(common > 0 and 4 * common >= 3 * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([part.column(c).filter(pa.array(keep, pa.bool_())) for c in "ab"], ["a", "b"])

    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint")


def linked_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document: the smallest id that links lead to.

    Two texts are linked if their sets of lower-case five-word shingles have a Jaccard similarity of
    at least 0.75. Null and wordless texts are linked with nothing. Rows with a null doc_id are left
    out, and rows that repeat a document count once.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    common, total = count_sketch(docs)
    parts = ranges_for(total / 4)
    both = stored(describe_sets(docs, common, parts), "shingle_sets")
    sets = both.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(F.struct("digest", "n_shingles")).alias("s")).select("doc_id", "s.*")
    leads = stored(sets.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("lead")), "digest_leads")
    sets = stored(sets.join(leads, "digest", "left").select("doc_id", "n_shingles", F.coalesce("lead", "doc_id").alias("lead")), "set_leads")

    shared = shared_keys(both.where(F.col("part").isNotNull()).select("part", "keys", "owners", "places", "flags"), parts)
    of_lead = shared.join(sets.select(F.col("doc_id").alias("owner"), "lead"), "owner").select(
        "key", F.col("lead").alias("doc"), F.shiftright("place", 32).alias("at"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("size")).distinct()
    postings = stored(of_lead, "shingle_postings")

    def near(x: str, y: str):
        """Whether the tokens from this one on can still make the sets similar."""
        left = F.least(F.col(f"{x}.size") - F.col(f"{x}.at"), F.col(f"{y}.size") - F.col(f"{y}.at"))
        return 7 * left >= 3 * (F.col(f"{x}.size") + F.col(f"{y}.size"))

    pair = (F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
    central = postings.groupBy("key").agg(F.min_by(F.struct("doc", "at", "size"), F.struct(F.col("at") / F.col("size"), "doc")).alias("c")).select("key", "c.*")
    prefixes = stored(postings.groupBy("doc").agg(F.collect_set("key").alias("keys"), F.max("size").alias("size")), "shared_prefixes")
    stars = stored(postings.alias("x").join(central.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.doc") != F.col("y.doc")) & near("x", "y"))
                   .select(*pair).distinct(), "candidates")
    active = postings.select(F.col("doc").alias("doc_id")).distinct()
    texts = stored(docs.join(active, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")), "active_texts")
    links = stored(similar_pairs(enough_in_common(stars, prefixes), texts), "links")
    groups = components(links)

    marked = stored(postings.join(groups.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc")), "marked_postings")
    by_group = marked.groupBy("key", "component").count()
    main = by_group.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    open_ = stored(marked.join(main.select("key", "main"), "key"), "open_postings")

    def across(small: str, large: str) -> DataFrame:
        """Pairs of different groups, the smaller set from the entries of one kind, the larger from another.

        The first token that similar sets share stands in the first seventh of the smaller one. Texts
        that only have common tokens later on, as form letters do, thus meet nobody.
        """
        return (open_.where(f"7 * at <= size and {small}").alias("x")
                .join(open_.where(large).alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                      & (F.col("x.size") <= F.col("y.size")) & near("x", "y")).select(*pair))

    rest = (across("component <> main", "true").unionByName(across("component = main", "component <> main"))
            .distinct().join(stars, ["a", "b"], "left_anti"))
    more = stored(similar_pairs(enough_in_common(rest, prefixes), texts), "links")
    groups = components(links.unionByName(more)) if more.take(1) else groups
    return sets.join(groups.withColumnRenamed("id", "lead"), "lead", "left").select("doc_id", "n_shingles", F.coalesce("component", "lead").alias("component_id"))
