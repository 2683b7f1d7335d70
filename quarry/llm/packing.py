"""Packing token ids into training sequences of fixed size, planned as a cutting-stock problem.

Whole sequences are cut off long documents first. What is left of each document is shorter than a
sequence, so its lengths form a histogram with fewer entries than a sequence has tokens. A linear
program covers that histogram with patterns, which are sets of lengths that fit in one sequence. It
starts with no patterns; a knapsack table finds those that its prices make worthwhile. Rounded down,
the patterns say how many sequences are built from which lengths, and documents take these places by
their rank among those of equal length. Documents without a place are joined end to end and cut at
full sequences, which costs a cut in place of padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.wordbpe import vocabulary
from quarry.session import stored

CUT_PRICE = 16  # tokens of padding that are worse than cutting a document
WIDTH = 16  # lengths in a class of the linear program
TURNS, COLUMNS = 200, 20  # price tables, and patterns taken from each; more only make the plan better
RANKED = 5000  # documents of one length that one task ranks
TASK_SHIFT = 36  # sequences numbered in one task: fewer than 2 ** 36


def best_fill(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For every room up to ``capacity``: the highest price of classes that fit, and how often each is taken."""
    best, taken = np.zeros(capacity + 1), [np.zeros(len(sizes), int)]
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        value = best[room - sizes[fits]] + prices[fits]
        best[room], own = best[room - 1], taken[room - 1]
        if len(fits) and value.max() > best[room]:
            top = fits[value.argmax()]
            best[room], own = value.max(), taken[room - sizes[top]].copy()
            own[top] += 1
        taken.append(own)
    return best, taken


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, cut: float) -> list[tuple[np.ndarray, float]]:
    """Patterns (how often each class is taken) and their numbers, by the simplex method with priced columns.

    A sequence costs ``capacity``. A document may also be cut, which costs its size and the share ``cut`` of it.
    """
    basis: list[np.ndarray | None] = [None] * len(sizes)  # None: documents of one class to cut
    inverse, amount, prices = np.eye(len(sizes)), counts.astype(float), sizes * (1 + cut)
    for _ in range(TURNS):
        best, taken = best_fill(sizes, prices, capacity)
        gain = prices + best[capacity - sizes] - capacity
        if gain.max() <= 1e-4 * capacity:
            break
        for first in np.argsort(-gain)[:COLUMNS]:
            column = taken[capacity - sizes[first]].copy()
            column[first] += 1
            profit = prices @ column - capacity
            if profit <= 1e-4 * capacity:  # columns before it changed the prices
                continue
            change = inverse @ column
            able = np.flatnonzero(change > 1e-5)
            out = able[np.argmin(np.maximum(amount[able], 0) / change[able])]
            basis[out] = column
            inverse[out] /= change[out]
            step = amount[out] / change[out]
            prices = prices - profit * inverse[out]
            change[out] = 0
            amount = amount - step * change
            amount[out] = step
            inverse -= change[:, None] * inverse[out]
    return [(column, number) for column, number in zip(basis, amount) if column is not None and number > 1e-6]


def exact_lengths(classes: list[int], left: np.ndarray, size: int) -> list[int] | None:
    """Lengths with documents left, one of each class, that fill a sequence but for ``CUT_PRICE`` tokens at most.

    The last one may be of another class. None if there are none.
    """
    taken, left = [], left.copy()
    for k in classes[:-2]:
        own = left[k * WIDTH:(k + 1) * WIDTH]
        if not own.any():
            return None
        taken.append(k * WIDTH + int(own.argmax()))
        left[taken[-1]] -= 1
    room = size - sum(taken)
    if len(classes) == 1:
        near = np.flatnonzero(left[size - CUT_PRICE:])
        return [size - CUT_PRICE + int(near[-1])] if len(near) else None
    one = np.arange(classes[-2] * WIDTH, (classes[-2] + 1) * WIDTH)
    for gap in range(CUT_PRICE + 1):
        other = room - gap - one
        good = (other > 0) & (other < size)
        pairs = np.minimum(left[one[good]], left[other[good]] - (one[good] == other[good]))
        if len(pairs) and pairs.max() > 0:
            best = pairs.argmax()
            return [*taken, int(one[good][best]), int(other[good][best])]
    return None


@dataclass
class Plan:
    """Places by length and rank. A document takes the last place of its length whose rank is not above its own."""

    length: np.ndarray
    rank: np.ndarray
    times: np.ndarray  # documents of this length in each of the sequences; 0: joined end to end
    sequence: np.ndarray
    offset: np.ndarray  # in the sequence, or from the start of the joined documents
    joined_at: int  # number of the first sequence of joined documents
    ends: np.ndarray  # where the last joined sequences end
    size: int


def plan_sequences(histogram: dict[int, int], size: int) -> Plan:
    """Places for all documents of a histogram of lengths below ``size``."""
    left = np.zeros(size, np.int64)
    left[list(histogram)] = list(histogram.values())
    used, places, sequence = np.zeros(size, np.int64), [], 0
    for middle in (1, 0, 1):  # a class counts as its middle or its least length; each turn plans what the last one left
        counts = np.add.reduceat(left, np.arange(0, size, WIDTH))
        classes = np.flatnonzero(counts)
        sizes = np.maximum(1, 2 * classes + middle)
        patterns = solve_patterns(sizes, counts[classes], 2 * size // WIDTH, CUT_PRICE / size)
        for times, number in sorted(patterns, key=lambda p: -p[1]):
            kinds, number = np.repeat(classes, times)[::-1].tolist(), int(np.ceil(number - 1e-6))
            while number and (found := exact_lengths(kinds, left, size)):
                rows, times = np.unique(found, return_counts=True)
                x = min(number, int((left[rows] // times).min()))
                ends = np.cumsum(rows * times)
                places += zip(rows, used[rows], times, [sequence] * len(rows), ends - rows * times)
                used[rows] += times * x
                left[rows] -= times * x
                number, sequence = number - x, sequence + x
    rows = np.flatnonzero(left)
    ends = np.cumsum(rows * left[rows])
    places += zip(rows, used[rows], [0] * len(rows), [0] * len(rows), ends - rows * left[rows])
    # the rest of the joined documents fills sequences whose sizes are powers of two, which need no padding
    total = int(ends[-1]) if len(ends) else 0
    cuts = [total // size * size]
    for k in reversed(range(size.bit_length())):
        if total % size >> k & 1:
            cuts.append(cuts[-1] + (1 << k))
    return Plan(*np.array(sorted(places), np.int64).T, sequence, np.array(cuts), size)


def place(plan: Plan, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of the documents with these lengths and ranks: (document, start, end, sequence, offset)."""
    shift = np.int64(max(1, int(max(rank.max(initial=0), plan.rank.max(initial=0)))).bit_length())
    row = np.searchsorted((plan.length << shift) + plan.rank, (length << shift) + rank, side="right") - 1
    order, times = rank - plan.rank[row], plan.times[row]
    whole = np.flatnonzero(times > 0)
    fit, turn = np.divmod(order[whole], times[whole])
    pieces = [np.stack([whole, np.zeros(len(whole), np.int64), length[whole], plan.sequence[row[whole]] + fit, plan.offset[row[whole]] + turn * length[whole]])]
    cut = np.flatnonzero(times == 0)
    start = plan.offset[row[cut]] + order[cut] * length[cut]
    end, at, full = start + length[cut], start.copy(), int(plan.ends[0])
    while len(cut):
        short = np.searchsorted(plan.ends, at, side="right")
        inside = at < full
        begins = np.where(inside, at // plan.size * plan.size, plan.ends[np.maximum(short, 1) - 1])
        stop = np.minimum(end, np.where(inside, begins + plan.size, plan.ends[np.minimum(short, len(plan.ends) - 1)]))
        number = plan.joined_at + np.where(inside, at // plan.size, full // plan.size + short - 1)
        pieces.append(np.stack([cut, at - start, stop - start, number, at - begins]))
        more = stop < end
        cut, start, end, at = cut[more], start[more], end[more], stop[more]
    return tuple(np.concatenate(pieces, axis=1))


def cut_ids(ids: pa.Array, tokens: np.ndarray) -> pa.Array:
    """The packed ids of all rows, one after another, cut into pieces of so many ``tokens``; they share the memory."""
    if not len(tokens):
        return pa.array([], pa.binary())
    _, ends, data = ids.cast(pa.binary()).buffers()
    first = np.frombuffer(ends, np.int32)[ids.offset]
    return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer((first + 4 * np.append(0, np.cumsum(tokens))).astype(np.int32)), data])


def pack(tokens: DataFrame, size: int = 2048, encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset) for every piece of every document.

    ``tokens`` has ``ids`` as little-endian 32-bit numbers, and ``size`` is a power of two. Each token
    lies in exactly one piece, and the pieces of a sequence follow each other without gaps. A sequence
    lacks at most ``CUT_PRICE`` tokens, or has a power of two of them. Documents without tokens have no
    piece; repeated rows are packed each; other columns are ignored. ``encode`` may make batches with
    ``doc_id`` and ``ids`` out of the (doc_id, text) that ``tokens`` then has, without a step of its own.
    """
    source = "ids" if "ids" in tokens.columns else "text"
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"doc_id {id_type}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

    def cut_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows = (TaskContext.get().partitionId() + 1) << TASK_SHIFT, 0
        for batch in encode(batches):
            ids = pc.fill_null(batch.column("ids"), b"")
            total = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            number = -(-total // size)
            row = np.repeat(np.arange(len(total)), number)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)) * size
            end = np.minimum(start + size, total[row])
            full = end - start == size
            sequence = first + np.cumsum(full) - 1
            first += int(full.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), cut_ids(ids, end - start), pa.array(total[row]),
                 pa.array(sequence, mask=~full), pa.array(np.zeros(len(row), np.int64)), pa.array((np.int64(TaskContext.get().partitionId()) << TASK_SHIFT) + rows + np.arange(len(row)))],
                [*names, "row"])
            rows += len(row)

    pieces = stored(tokens.select("doc_id", source).mapInArrow(cut_long, f"{schema}, row bigint"), "packing")
    rest = pieces.where("sequence_id IS NULL").withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    histogram = {r["length"]: r["count"] for r in rest.groupBy("length").count().collect()}  # fewer than `size` rows
    if not histogram:
        return pieces.select(names)
    plan = plan_sequences(histogram, size)

    groups = [(n, -(-count // RANKED)) for n, count in histogram.items()]
    rest = rest.join(F.broadcast(tokens.sparkSession.createDataFrame(groups, "length bigint, groups bigint")), "length")
    rest = rest.withColumn("group", F.pmod(F.xxhash64("row"), "groups"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rest.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1
    ranked = rest.withColumn("own", own).join(sizes, ["length", "group"]).withColumn("rank", F.col("before") + F.col("own"))

    @F.arrow_udf("array<struct<first bigint, tokens bigint, sequence_id bigint, offset bigint>>")
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        vocabulary.cache_clear()  # a reused worker would hold what it encoded with
        row, start, end, sequence, offset = place(plan, length.to_numpy(), rank.to_numpy())
        order = np.argsort(row, kind="stable")
        fields = [pa.array(x[order]) for x in (start, end - start, sequence, offset)]
        ends = np.cumsum(np.bincount(row, minlength=len(length)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays(fields, ["first", "tokens", "sequence_id", "offset"]))

    # the ids stay with Spark: only lengths and ranks go to the function, and its answer says where to cut
    placed = ranked.select("doc_id", "start", "ids", "doc_tokens", F.inline(places("length", "rank")))
    cut = F.substring("ids", (4 * F.col("first") + 1).cast("int"), (4 * F.col("tokens")).cast("int"))
    placed = placed.select("doc_id", (F.col("start") + F.col("first")).alias("start"), cut.alias("ids"), "doc_tokens", "sequence_id", "offset")
    return pieces.where("sequence_id IS NOT NULL").select(names).unionByName(placed)
