"""SentencePiece encoding and decoding of whole text columns with a BPE model.

Texts are cut at spaces, and each distinct segment is encoded once unless an earlier batch had it. New segments stand in
one long string whose suffix array answers where every piece of the vocabulary occurs. These
occurrences are the edges of a graph over text positions. Sorted by position they are relaxed: the
best way to a position ends in the one piece that byte-pair merging would put there, which is the
case if it can stand beside the last piece of the way to its start. The ids equal those of the
SentencePiece library, except that a literal U+2581 in a text is kept as such and not read as a space.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.llm.words import text_slices

SPACE = "▁"
OWN_SPACE = 0x110000  # stands for a U+2581 that the text itself holds
UNKNOWN = 1 << 22  # ids from here on are code points without a piece
SLICE_BYTES = 2 << 20  # of text encoded at once; sorted suffixes take many times their text
CODE_BITS = np.uint64(21)
REMEMBERED = 700_000  # segments; beyond, the older half is forgotten


@dataclass
class Pieces:
    """A BPE vocabulary prepared for encoding; ids index all arrays."""

    names: list[str]
    ids: np.ndarray  # of the pieces that encoding can yield, in the order of ``keys``
    keys: np.ndarray  # their code points, one row per piece
    rank: np.ndarray  # order in which merges happen; -1 for single characters
    left: np.ndarray  # the two parts that merge into a piece
    right: np.ndarray
    pair: np.ndarray  # sorted left << 32 | right of all merges, with
    pair_rank: np.ndarray  # the rank of each
    bonds: np.ndarray  # sorted neighbouring characters that some piece holds together
    bytes_at: int  # id of byte 0
    spaces: list[list[int]]  # ids of 0 to 16 spaces in a row
    written: list[bytes]  # what each id stands for in a text; nothing for marks such as the end of a text

    @staticmethod
    def load(path: str) -> Pieces:
        """Read a SentencePiece BPE model with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        usual = [i for i, n in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        number = {names[i]: i for i in usual}
        order = sorted((i for i in usual if len(names[i]) > 1), key=lambda i: (-model.get_score(i), i))
        rank = np.full(len(names) + 1, -1)
        rank[order] = np.arange(len(order))
        merges = {(number[names[i][:k]], number[names[i][k:]]): int(rank[i]) for i in order
                  for k in range(1, len(names[i])) if names[i][:k] in number and names[i][k:] in number}
        left, right, able = np.full((3, len(names) + 1), -1)
        for i in usual:
            parts, last = [number.get(c, -1) for c in names[i]], (-1, -1)
            while len(parts) > 1 and (best := min((merges.get(p, len(names)), k) for k, p in enumerate(zip(parts, parts[1:]))))[0] < len(names):
                last = (parts[best[1]], parts[best[1] + 1])
                parts[best[1]:best[1] + 2] = [order[best[0]]]
            left[i], right[i] = last
            able[i] = parts == [i]
        good = [i for i in usual if able[i] > 0 and names[i].lstrip(SPACE) or names[i] == SPACE]
        width = max(len(names[i]) for i in good) + 1
        keys = np.zeros((len(good), width), np.uint32)
        for row, i in zip(keys, good):
            row[:len(names[i])] = [ord(c) for c in names[i]]
        pairs = sorted((a << 32 | b, r) for (a, b), r in merges.items())
        bonds = np.array(sorted({ord(a) << 21 | ord(b) for i in good for a, b in zip(names[i], names[i][1:])}), np.uint64)
        spaces = []
        for n in range(17):
            row = [number[SPACE]] * n
            while k := next((k for k, p in enumerate(zip(row, row[1:]), 1) if p in merges), 0):
                row[k - 1:k + 1] = [number[names[row[k - 1]] + names[row[k]]]]
            spaces.append(row)
        bytes_at = next(i for i in range(len(names)) if model.is_byte(i))
        written = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        written[bytes_at:bytes_at + 256] = [bytes([b]) for b in range(256)]
        return Pieces(names, np.array(good), keys, rank, left, right, np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs]),
                      bonds, bytes_at, spaces, written)

    def beside(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` side by side.

        Going back in time, the younger of the two is taken apart; if the parts that then touch
        would merge before the younger one came to be, the two can't stand together.
        """
        good = np.ones(len(a), bool)
        open_ = np.flatnonzero((a < UNKNOWN) & (b < UNKNOWN))
        a, b = a[open_], b[open_]
        limit = np.full(len(a), len(self.rank))
        while len(open_):
            pair = a << 32 | b
            at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
            bad = (self.pair[at] == pair) & (self.pair_rank[at] < limit)
            good[open_[bad]] = False
            first, second = self.rank[a], self.rank[b]
            stay = ~bad & (np.maximum(first, second) >= 0)
            open_, a, b, first, second = open_[stay], a[stay], b[stay], first[stay], second[stay]
            older = first > second
            limit = np.where(older, first, second + 1)
            a, b = np.where(older, self.right[a], a), np.where(older, b, self.left[b])
        return good


def suffix_array(codes: np.ndarray, width: int) -> np.ndarray:
    """Positions sorted by the ``width`` characters from each on, by doubling sorted lengths."""
    padded = np.concatenate([codes, np.zeros(3, codes.dtype)]).astype(np.uint64)
    key = padded[:-3] << CODE_BITS << CODE_BITS | padded[1:-2] << CODE_BITS | padded[2:-1]
    length = 3
    while True:
        order = np.argsort(key)
        if length >= width:
            return order
        ranked = key[order]
        rank = np.empty(len(key), np.uint64)
        rank[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
        after = np.zeros(len(key), np.uint64)
        after[:-length] = rank[length:]
        key = rank << np.uint64(32) | after
        length *= 2


def edges(pieces: Pieces, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and id of every occurrence of every piece."""
    width = pieces.keys.shape[1]
    order = suffix_array(codes, width - 1)
    padded = np.concatenate([codes, np.zeros(width, np.uint32)])
    suffixes = np.ndarray(len(codes), f"<U{width}", padded, strides=(4,))[order]
    size = (pieces.keys > 0).sum(axis=1)
    above = pieces.keys.copy()
    above[np.arange(len(size)), size] = 0x7FFFFFFF
    low, high = (np.searchsorted(suffixes, k.view(f"<U{width}")[:, 0]) for k in (pieces.keys, above))
    times = high - low
    inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return order[np.repeat(low, times) + inner], np.repeat(size, times), np.repeat(pieces.ids, times)


def encode_segments(pieces: Pieces, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all segments in a row, each with a space before it, and the number of ids of each."""
    joined = SPACE + f"\0{SPACE}".join(segments) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    sizes = np.fromiter(map(len, segments), np.int64, len(segments)) + 2
    starts = np.cumsum(sizes) - sizes
    own = codes == ord(SPACE)
    own[starts] = False
    codes[own] = OWN_SPACE
    start, length, piece = edges(pieces, codes)
    single = np.zeros(len(codes), bool)
    single[start[length == 1]] = True
    single[starts + sizes - 1] = True
    other = np.flatnonzero(~single)
    start = np.concatenate([start, other])
    length = np.concatenate([length, np.ones(len(other), np.int64)])
    piece = np.concatenate([piece, UNKNOWN + codes[other].astype(np.int64)])

    bond = codes[:-1].astype(np.uint64) << CODE_BITS | codes[1:]
    at = np.minimum(np.searchsorted(pieces.bonds, bond), len(pieces.bonds) - 1)
    begins = np.append(True, pieces.bonds[at] != bond)  # no piece reaches across the start of a unit
    unit = np.maximum.accumulate(np.where(begins, np.arange(len(codes)), 0))

    end = start + length
    key = (end - unit[start]) * 32 + 31 - length
    order = np.argsort(key)
    start, end, piece, key = start[order], end[order], piece[order], key[order]
    last = np.full(len(codes) + 1, -1)
    cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else []
    for a, b in zip(cuts, [*cuts[1:], len(key)]):
        todo = np.flatnonzero(last[end[a:b]] < 0) + a
        if len(todo):
            first = begins[start[todo]]
            good = first.copy()
            good[~first] = pieces.beside(last[start[todo[~first]]], piece[todo[~first]])
            last[end[todo[good]]] = piece[todo[good]]

    size = np.ones(len(pieces.names) + 1, np.int64)
    size[pieces.ids] = (pieces.keys > 0).sum(axis=1)
    chosen = np.zeros(len(codes) + 1, bool)
    is_end = np.append(begins[1:], True)
    now = np.flatnonzero(is_end) + 1
    now = now[last[now] >= 0]
    while len(now):
        chosen[now] = True
        token = last[now]
        before = now - np.where(token < UNKNOWN, size[np.minimum(token, len(pieces.names))], 1)
        now = before[~begins[before]]
    at = np.flatnonzero(chosen)
    ids, owner = last[at], np.searchsorted(starts, at - 1, side="right") - 1
    unknown = np.flatnonzero(ids >= UNKNOWN)
    if len(unknown):
        points, which = np.unique(ids[unknown] - UNKNOWN, return_inverse=True)
        raw = [(SPACE if p == OWN_SPACE else chr(p)).encode("utf-8", "surrogatepass") for p in points]
        times = np.ones(len(ids), np.int64)
        times[unknown] = np.array([len(r) for r in raw])[which]
        first = np.cumsum(times) - times
        ids, owner = np.repeat(ids, times), np.repeat(owner, times)
        table = np.zeros((len(raw), 4), np.int64)
        for row, r in zip(table, raw):
            row[:len(r)] = list(r)
        for k in range(4):
            has = times[unknown] > k if k else np.ones(len(unknown), bool)
            ids[first[unknown[has]] + k] = pieces.bytes_at + table[which[has], k]
    return ids, np.bincount(owner, minlength=len(segments))


@lru_cache(maxsize=1)
def remembered(vocabulary: str) -> dict[str, bytes]:
    """Segments that this process has encoded with a vocabulary, from one task to the next."""
    return {}


def encode_new(pieces: Pieces, segments: list[str], known: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``encode_segments``, but only for segments that are not ``known`` yet; adds them."""
    if len(known) > REMEMBERED:
        for old in list(islice(known, len(known) // 2)):
            del known[old]
    new = [s for s in segments if s not in known]
    if new:
        ids, sizes = encode_segments(pieces, new)
        packed, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
        known.update(zip(new, (packed[a:b] for a, b in zip([0, *ends], ends))))
    found = list(map(known.__getitem__, segments))
    return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


def encode_texts(pieces: Pieces, texts: pa.Array, known: dict[str, bytes] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the number of ids of each; none for a null or empty text.

    ``known`` holds ids of segments encoded before. It saves work and does not change the result.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern(texts, " ")
    coded = lists.flatten().dictionary_encode()
    flat, sizes = encode_new(pieces, coded.dictionary.to_numpy(zero_copy_only=False).tolist(), {} if known is None else known)
    index = coded.indices.to_numpy()
    counts = sizes[index]
    ends = np.cumsum(counts)
    shift = (np.cumsum(sizes) - sizes)[index] - (ends - counts)
    ids = flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift, counts)]
    parts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.repeat(np.arange(len(parts)), parts), counts)
    keep = ~pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)[owner]
    ids, owner = ids[keep], owner[keep]

    # spaces that no word took merge with each other last
    lone = np.append(ids == pieces.spaces[1][0], False)
    joins = lone[1:] & lone[:-1]
    joins[:-1] &= owner[1:] == owner[:-1]
    if joins.any():
        runs = np.flatnonzero(np.diff(np.concatenate([[False], joins, [False]]).astype(int)))
        keep, new = np.ones(len(ids), bool), ids.copy()
        for a, b in zip(runs[::2], runs[1::2] + 1):
            row = pieces.spaces[16] * ((b - a) // 16) + pieces.spaces[(b - a) % 16]
            new[a:a + len(row)] = row
            keep[a + len(row):b] = False
        ids, owner = new[keep], owner[keep]
    return ids, np.bincount(owner, minlength=len(parts))


def decode_ids(pieces: Pieces, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The UTF-8 bytes of each text, without the space that encoding puts before it."""
    ends = np.cumsum(counts)
    return [b"".join(map(pieces.written.__getitem__, ids[e - n:e].tolist())).removeprefix(b" ") for e, n in zip(ends.tolist(), counts.tolist())]


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, n_tokens, token_ids, restored) for every row of ``docs``.

    ``restored`` says whether decoding the ids gives back the text exactly. A null or empty text has
    no tokens; repeated rows are encoded each; other columns are ignored.
    """

    vocabulary = hashlib.sha256("\0".join(pieces.names).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered(vocabulary)
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                texts = pc.fill_null(part.column("text"), "")
                ids, counts = encode_texts(pieces, texts, known)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
                restored = pc.equal(texts.cast(pa.binary()), pa.array(decode_ids(pieces, ids, counts), pa.binary()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), lists, restored],
                                                 ["doc_id", "n_tokens", "token_ids", "restored"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens bigint, token_ids array<int>, restored boolean")


def decode(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, text) for every row of ``tokens``, which holds ``token_ids`` as ``encode`` returns them.

    No ids give an empty text, null a null text. Bytes that are no whole character, as at the end of
    a list that was cut, become U+FFFD. Ids that the vocabulary does not have are an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids, counts = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            if ids.null_count or len(ids) and not 0 <= pc.min(ids).as_py() <= pc.max(ids).as_py() < len(pieces.names):
                raise ValueError(f"token ids must be from 0 to {len(pieces.names) - 1}")
            texts = [t.decode("utf-8", "replace") for t in decode_ids(pieces, ids.to_numpy(), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))],
                                             ["doc_id", "text"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {id_type}, text string")
