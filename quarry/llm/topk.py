"""Exact top-k search by inner product over vectors grouped by length.

The whole table is dealt into groups of similar length (Euclidean norm), and each group into blocks.
Every query first meets the longest candidates; its k-th best score among them is a threshold that
it carries along. Divided by the query's length, this is the least length a useful candidate needs,
so queries are only joined with groups that reach it. Within a block, the threshold over both
lengths is the least cosine a useful candidate needs: above 1 the block is skipped; if high, a few
leading coordinates and the length of the rest rule out candidates; if low, candidates are cut by
their own length. What remains is multiplied out in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

GROUP = 1 << 16  # candidates of similar length
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 512
QUERY_BLOCKS = 8  # in a partition
PARTS = 8  # length groups in a candidate block
HIGH_COSINE = 0.5  # from this local threshold on, coordinates prune better than lengths

BLOCK = "dims int, longest double, ids binary, vectors binary"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector is null or a component is not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def pack(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors of one dimension, each partition's longest vectors first."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for d in np.unique(dims):
                own = np.flatnonzero(dims == d)
                m = batch.column("vector").take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), d)
                norms = np.sqrt((m.astype(float) ** 2).sum(axis=1))
                order = np.argsort(-norms, kind="stable")
                for at in range(0, len(own), size):
                    pick = order[at:at + size]
                    yield pa.RecordBatch.from_pylist(
                        [{"dims": int(d), "longest": float(norms[pick[0]]), "ids": ids[own[pick]].astype(np.int64).tobytes(),
                          "vectors": m[pick].astype(np.int64).tobytes()}],
                        pa.schema([("dims", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return rows.mapInArrow(packed, BLOCK)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query, candidate, score) of each query in one candidate block, sorted longest first.

    ``least`` has the score that a candidate of each query must reach, and is raised where k of them
    do better. Ties go to the smaller id. Products of up to 2**52 are exact in doubles, and larger ones are
    multiplied in integers.
    """
    reach = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1])
    kind = np.float64 if reach < 2 ** 52 else np.int64
    q, v = queries.astype(kind), vectors.astype(kind)
    q_length, v_length = np.sqrt((q.astype(float) ** 2).sum(axis=1)), np.sqrt((v.astype(float) ** 2).sum(axis=1))
    head = max(1, vectors.shape[1] // 4)
    q_rest, v_rest = (np.sqrt((m[:, head:].astype(float) ** 2).sum(axis=1)) for m in (q, v))
    found: list[list[np.ndarray]] = [[] for _ in range(len(q))]
    for part in np.array_split(np.arange(len(v)), min(PARTS, len(v))):
        bound = q_length * v_length[part[0]]
        cosine = np.divide(least, bound, out=np.where(least > 0, np.inf, -np.inf), where=bound > 0)
        open_ = np.flatnonzero(cosine <= 1 + 1e-9)
        by_coordinate = open_[cosine[open_] >= HIGH_COSINE]
        by_length = open_[cosine[open_] < HIGH_COSINE]
        for rows, coordinates in ((by_coordinate, True), (by_length, False)):
            if not len(rows):
                continue
            limit = least[rows, None] - 1e-6 * np.abs(np.where(np.isfinite(least[rows, None]), least[rows, None], 0)) - 1e-6
            if coordinates:
                able = q[rows, :head].astype(float) @ v[part, :head].astype(float).T + q_rest[rows, None] * v_rest[part] >= limit
            else:
                able = q_length[rows, None] * v_length[part] >= limit
            keep = part[able.any(axis=0)]
            if not len(keep):
                continue
            scores = q[rows] @ v[keep].T
            for i, own in zip(rows, scores):
                good = np.flatnonzero((own >= least[i]) & (ids[keep] != query_ids[i]))
                if not len(good):
                    continue
                new = np.stack([own[good].astype(np.int64), ids[keep[good]]])
                both = np.concatenate([*found[i], new], axis=1)
                both = both[:, np.lexsort((both[1], -both[0]))]
                top = both[:, np.append(True, (np.diff(both) != 0).any(axis=0))][:, :k]
                found[i] = [top]
                if top.shape[1] == k:
                    least[i] = top[0, -1]
    size = [f[0].shape[1] if f else 0 for f in found]
    flat = np.concatenate([f[0] for f in found if f], axis=1) if any(size) else np.empty((2, 0), np.int64)
    return np.repeat(query_ids, size), flat[1], flat[0]


def length_groups(candidates: DataFrame) -> DataFrame:
    """Blocks of candidates with the number of their length group, over the whole table; equal lengths are split by id."""
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    groups = max(1, -(-candidates.count() // GROUP))
    dealt = candidates.select("id", "vector").repartitionByRange(groups, F.size("vector"), length, "id")
    return stored(pack(dealt, CANDIDATE_BLOCK).withColumn("group", F.spark_partition_id()), "length_groups")


def with_thresholds(queries: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """Blocks of queries with the score that each query's candidates must reach (``least``), found among
    the block of the longest candidates, and the length that they need for it (``reach``)."""
    parts = max(1, -(-queries.count() // (QUERY_BLOCKS * QUERY_BLOCK)))
    blocks = pack(queries.select("id", "vector").repartition(parts), QUERY_BLOCK).select(
        "dims", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.spark_partition_id().alias("part"))
    longest = groups.groupBy("dims").agg(F.max_by(F.struct("ids", "vectors"), "longest").alias("b")).select(
        "dims", "b.*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, ids, v = block_pair(batch, row)
                least = np.full(len(q), -np.inf)
                best_in_block(q, q_ids, v, ids, k, least)
                lengths = np.sqrt((q.astype(float) ** 2).sum(axis=1))
                reach = np.divide(least, lengths, out=np.zeros(len(q)), where=least > 0).min() * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(row, 1) for c in ("dims", "q_ids", "q_vectors")),
                                                  pa.array([least.tobytes()]), pa.array([reach])], ["dims", "q_ids", "q_vectors", "least", "reach"])

    return stored(blocks.join(longest, ["dims", "part"]).select("dims", "q_ids", "q_vectors", "ids", "vectors")
                  .mapInArrow(start, "dims int, q_ids binary, q_vectors binary, least binary, reach double"), "query_blocks")


def block_pair(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and vectors of the queries and of the candidates in a row."""
    q_ids, q, ids, v = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int64) for c in ("q_ids", "q_vectors", "ids", "vectors"))
    dims = batch.column("dims")[row].as_py()
    return q_ids, q.reshape(len(q_ids), dims), ids, v.reshape(len(ids), dims)


def within_reach(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """Each block of queries once per length group that may hold one of their best candidates."""
    lengths = groups.groupBy("dims", "group").agg(F.max("longest").alias("longest")).groupBy("dims").agg(
        F.collect_list(F.struct("group", "longest")).alias("lengths"))
    able = F.filter("lengths", lambda g: g["longest"] >= F.col("reach"))
    return blocks.join(lengths, "dims").select("dims", "q_ids", "q_vectors", "least", F.explode(able["group"]).alias("group"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the highest inner product per query.

    Both inputs have (id, vector array<bigint>). A candidate with the query's id is its own and is
    left out; vectors are compared within one dimension; rows with a null id or vector take no part,
    and repeated rows count once. Ties go to the smaller id, and fewer candidates give fewer ranks.
    """
    clean = lambda df: df.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    groups = length_groups(clean(candidates))
    work = within_reach(with_thresholds(clean(queries), groups, k), groups).join(groups, ["dims", "group"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q, ids, v = block_pair(batch, row)
                out = best_in_block(q, q_ids, v, ids, k, np.frombuffer(batch.column("least")[row].as_buffer()).copy())
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["query_id", "vec_id", "score"])

    best = work.select("dims", "q_ids", "q_vectors", "least", "ids", "vectors").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
