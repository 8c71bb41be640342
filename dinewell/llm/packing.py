"""Pack tokenized documents into training sequences of one length.

Each document is its token ids and an end mark.  Whole windows are cut from
long documents first.  What remains of the documents is dealt out by
Karmarkar-Karp multiway differencing: every document starts as a partition of
its own, and the two partitions with the largest imbalance are merged, the
fullest window of one with the emptiest of the other, until one near-equal
partition is left.  Tokens above a window's capacity are cut off and fill the
windows below it; what is still left raises the number of windows, in lengths
that are powers of two and so need no padding.

Documents are packed in blocks as they are read, so nothing is shuffled and a
task holds one block at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.llm.tokens import tokenizer_path, word_encoder

END_OF_DOCUMENT = 2
CAPACITY = 4096


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of a document of the block."""

    document: int
    start: int
    length: int


def balanced_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` groups of near-equal total length.

    Returns the item numbers of each group.  Ties are broken by item number,
    so the same lengths always give the same groups.
    """
    follower = np.full(len(lengths) + 1, -1)
    heap = []
    for item, length in enumerate(lengths):
        totals = np.zeros(windows, dtype=np.int64)
        first, last = np.full(windows, -1), np.full(windows, -1)
        totals[0], first[0], last[0] = length, item, item
        heap.append((-length, item, totals, first, last))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, totals, first, last = heapq.heappop(heap)
        _, _, other, other_first, other_last = heapq.heappop(heap)
        # totals fall from left to right, so the reversed ones meet their opposites
        other, other_first, other_last = other[::-1], other_first[::-1], other_last[::-1]
        follower[last[last >= 0]] = other_first[last >= 0]
        first = np.where(first >= 0, first, other_first)
        last = np.where(other_last >= 0, other_last, last)
        totals = totals + other
        falling = np.argsort(-totals, kind="stable")
        totals = totals[falling]
        heapq.heappush(heap, (int(totals[-1] - totals[0]), order, totals, first[falling], last[falling]))
    groups: list[list[int]] = [[] for _ in range(windows)]
    for group, item in zip(groups, heap[0][3].tolist() if heap else [], strict=False):
        while item >= 0:
            group.append(item)
            item = int(follower[item])
    return groups


def _take(pieces: list[Piece], amount: int) -> list[Piece]:
    """Cut ``amount`` tokens off the end of ``pieces``."""
    taken = []
    while amount:
        piece = pieces.pop()
        part = min(amount, piece.length)
        taken.append(Piece(piece.document, piece.start + piece.length - part, part))
        if part < piece.length:
            pieces.append(Piece(piece.document, piece.start, piece.length - part))
        amount -= part
    return taken


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[list[Piece]]:
    """Cut and deal documents of these lengths (1 or more) into sequences.

    Each token lies in exactly one piece.  Every sequence is full or has a
    length that is a power of two.
    """
    sequences = [[Piece(n, start, capacity)] for n, length in enumerate(lengths) for start in range(0, length - capacity + 1, capacity)]
    rests = [Piece(n, length - length % capacity, length % capacity) for n, length in enumerate(lengths) if length % capacity]
    total = sum(rest.length for rest in rests)
    windows = [[rests[item] for item in group] for group in balanced_windows([r.length for r in rests], max(1, total // capacity))]
    space = capacity if total >= capacity else 0
    surplus: list[Piece] = []
    for window in windows:
        surplus += _take(window, max(0, sum(piece.length for piece in window) - space))
    for window in windows:
        window += _take(surplus, min(sum(p.length for p in surplus), space - sum(piece.length for piece in window)))
    sequences += [window for window in windows if window]
    left = sum(piece.length for piece in surplus)
    while left:
        size = 1 << (left.bit_length() - 1)
        sequences.append(_take(surplus, size))
        left -= size
    return sequences


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    block_tokens: int = 1 << 19,
) -> DataFrame:
    """Pack all rows of ``docs``; one row per piece of a document.

    Columns: the id; ``start`` and ``length`` of the piece within its document;
    ``doc_tokens``, the document's ids with its end mark; ``sequence_id`` and
    ``offset``, its place; ``token_ids``, little-endian unsigned 32-bit ids.
    A null or empty text is only its end mark.  Rows with a repeated or null id
    are documents of their own.  An empty table gives no rows.

    ``tokenizer`` is the path of a tokenizer that splits at white space, by
    default the word tokenizer in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or tokenizer_path()
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        number = TaskContext.get().partitionId() << 32

        def emit(ids: list[pa.Array], texts: list[bytes]) -> pa.RecordBatch:
            nonlocal number
            lengths = [len(text) // 4 for text in texts]
            sequences = pack(lengths, capacity)
            pieces = [piece for sequence in sequences for piece in sequence]
            sizes = [len(sequence) for sequence in sequences]
            places = [place for sequence in sequences for place in np.cumsum([0, *(p.length for p in sequence[:-1])]).tolist()]
            columns = {
                "id": pa.concat_arrays(ids).take(pa.array([p.document for p in pieces], pa.int64())),
                "start": pa.array([p.start for p in pieces], pa.int64()),
                "length": pa.array([p.length for p in pieces], pa.int64()),
                "doc_tokens": pa.array([lengths[p.document] for p in pieces], pa.int64()),
                "sequence_id": pa.array(np.repeat(np.arange(number, number + len(sizes)), sizes), pa.int64()),
                "offset": pa.array(places, pa.int64()),
                "token_ids": pa.array([texts[p.document][4 * p.start : 4 * (p.start + p.length)] for p in pieces], pa.binary()),
            }
            number += len(sizes)
            return pa.RecordBatch.from_pydict(columns)

        ids, texts, held = [], [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                ids.append(part.column("id"))
                new = [text + end for text in encoder.encode(part.column("text"))]
                texts += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    yield emit(ids, texts)
                    ids, texts, held = [], [], 0
        if texts:
            yield emit(ids, texts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"
    return rows.mapInArrow(packed, schema).withColumnRenamed("id", id_col)
