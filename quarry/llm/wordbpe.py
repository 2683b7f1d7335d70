"""Token ids of a byte-pair vocabulary with word ends, read from a ``tokenizers`` file.

White space only separates words for such a vocabulary, and it also ends a word where a letter or
digit meets punctuation. So texts are cut there, each distinct part is encoded once by the library,
and a worker remembers parts from one task to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarry.llm.words import split_words, text_slices

WORD, SIGN, APOSTROPHE = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = SIGN
KINDS[[b for b in range(128) if chr(b).isalnum()]] = WORD
KINDS[ord("'")] = APOSTROPHE  # "'s" is one token, so nothing is cut behind an apostrophe
LOWER = bytes(range(256)).lower()
REMEMBERED = 250_000  # parts; beyond, the older half is forgotten
ENCODED = 1000  # parts at a time, as what the library returns is large
SLICE_BYTES = 1 << 20


def separate(texts: pa.Array) -> pa.Array:
    """Lower-case texts with a space where an ASCII letter or digit meets a sign, or a sign meets one."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return texts
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    kind = KINDS[raw]
    cut = ((kind[:-1] == WORD) & (kind[1:] >= SIGN)) | ((kind[:-1] == SIGN) & (kind[1:] == WORD))
    shift = np.zeros(len(raw) + 1, np.int32)
    np.cumsum(cut, out=shift[1:-1])
    shift[-1] = shift[-2]
    spread = np.full(len(raw) + shift[-1], ord(" "), np.uint8)
    spread[np.arange(len(raw), dtype=np.int32) + shift[:-1]] = raw
    ends = ends - ends[0]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends + shift[ends]), pa.py_buffer(spread.tobytes().translate(LOWER)))


class WordPieces:
    """One vocabulary and the parts encoded so far, as little-endian 32-bit ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            for old in list(islice(self.known, len(self.known) // 2)):
                del self.known[old]
        new = [p for p in parts if p not in self.known]
        # a word of letters only is one unit for the model, which the library's whole path takes longer for
        plain = [p for p in new if p.isascii() and p.isalpha()]
        other = [p for p in new if not (p.isascii() and p.isalpha())]
        tokenize = self.tokenizer.model.tokenize
        for p in plain:
            self.known[p] = b"".join([t.id.to_bytes(4, "little") for t in tokenize(p)])
        for at in range(0, len(other), ENCODED):
            some = other[at:at + ENCODED]
            for p, e in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[p] = np.array(e.ids, "<u4").tobytes()
        return list(map(self.known.__getitem__, parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each."""
        parts, counts = split_words(separate(texts))
        coded = parts.dictionary_encode()
        found = self.encode_parts(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, index = np.frombuffer(b"".join(found), "<u4"), coded.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        times = sizes[index]
        ends = np.cumsum(times)
        first = np.repeat((np.cumsum(sizes) - sizes)[index] - (ends - times), times)
        first += np.arange(len(first))
        return ids[first], np.diff(np.append(0, ends)[np.append(0, np.cumsum(counts))])


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> WordPieces:
    """The vocabulary of this process, with the parts it knows from earlier tasks."""
    return WordPieces(definition)


def encoder(path: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that does what ``encode`` describes."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(definition)
        for batch in batches:
            part = None
            for part in text_slices(batch, limit=SLICE_BYTES):
                ids, counts = pieces.encode(pc.fill_null(part.column("text"), ""))
                ends = np.cumsum(counts)
                closed = np.insert(ids, ends, end)
                offsets = np.append(0, 4 * (ends + np.arange(1, len(ends) + 1))).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(closed)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], ["doc_id", "ids"])
            del batch, part  # not to be held while the next batch is read

    return run


def encode(docs: DataFrame, path: str, end: int) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the text's ids and ``end``, as little-endian 32-bit numbers.

    The tokenizer file at ``path`` is read here and sent to the tasks. Strings of its special tokens
    count as ordinary text. A null or empty text has only ``end``; repeated rows are encoded each.
    """
    return docs.select("doc_id", "text").mapInArrow(encoder(path, end), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")
