"""Find training documents that hold passages of a benchmark.

Words are hashed, and fixed masks pick some of the words in each short run:
two runs that differ only in words a mask leaves out share its hash, so a
passage is found although words of it were replaced.  The hashes of the
benchmark are joined with those of the training texts.  Around each hit the
document and the benchmark item are laid over each other and compared word by
word; only overlaps that hold enough equal words count.

Where many words were replaced, no long run is left.  But so many equal words
in so few places must lie close to each other somewhere: three of them within a
span that follows from both numbers.  So pairs of equal words are looked up at
each distance up to half that span, and go on if a third one is near.

The benchmark is read in blocks of a fixed number of words, each sent to all
tasks, so any size of benchmark is compared with all rows in bounded memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.llm.buffers import mix, powers, rows_kept, text_slices, word_hashes

#: Which words of a run count (1) and which may differ (0).
MASKS = ("11101100101", "1101001110011", "10111000011101")
#: Equal words count together if they lie within so many places; all overlaps with enough of them are found.
REACH = 60
BLOCK_WORDS = 1 << 20
#: Hits that are compared at once.
_HITS = 1 << 18
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _masked(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of each run of words under one mask; texts may run into each other."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(powers(len(mask) + 1, _STEP)[1:]):
        if mask[place] == "1":
            total += words[place : place + count] * factor
    return mix(total)


def _most_within_reach(equal: np.ndarray) -> int:
    """The largest number of equal words in ``REACH`` places next to each other."""
    total = np.concatenate([[0], np.cumsum(equal)])
    return int((total[min(REACH, len(equal)) :] - total[: max(1, len(total) - REACH)]).max())


class _Block:
    """Benchmark items as word hashes, with an index of their masked runs."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, items: list, min_words: int, min_share: float):
        self.words, self.offsets, self.items = words, offsets, items
        self.min_words, self.min_share = min_words, min_share
        self.owner = np.repeat(np.arange(len(items)), np.diff(offsets))
        lengths = np.diff(offsets)
        self.needed = np.minimum(min_words, min_share * lengths)
        masked = lengths >= min(map(len, MASKS))
        self.runs = [(mask, *self._index(mask, masked)) for mask in MASKS]
        doubles = np.maximum((np.ceil(self.needed).astype(np.int64) - 1) // 2, 1)
        self.span = np.where(masked, (np.minimum(lengths, REACH) - 1) // doubles, 0)  # of the three closest equal words
        gaps = range(1, int(self.span.max(initial=0)) // 2 + 1)
        self.pairs = [(mask, *self._index(mask, self.span >= 2 * gap)) for gap in gaps for mask in ["1" + "0" * (gap - 1) + "1"]]
        self.short = {int(mix(self._whole(n)[None])[0]): n for n in np.flatnonzero((lengths > 0) & ~masked).tolist()}

    def _index(self, mask: str, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the masked runs inside the chosen items, their places, and which hashes there may be."""
        hashes = _masked(self.words, mask)
        first, last = self.owner[: len(hashes)], self.owner[len(mask) - 1 :][: len(hashes)]
        whole = np.flatnonzero((first == last) & chosen[first])
        whole = whole[np.argsort(hashes[whole], kind="stable")]
        first_bits = min(22, int(len(whole)).bit_length() + 6)
        near = np.zeros(1 << first_bits, dtype=bool)
        near[hashes[whole] >> np.uint64(64 - first_bits)] = True
        return hashes[whole], whole, near

    def _whole(self, item: int) -> np.uint64:
        words = self.words[self.offsets[item] : self.offsets[item + 1]]
        return np.sum(words * powers(len(words) + 1, _STEP)[1:], dtype=np.uint64)

    @staticmethod
    def _shared(words: np.ndarray, mask: str, sorted_hashes: np.ndarray, places: np.ndarray, near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places (in the texts, in the benchmark) that share a masked run, some at a time."""
        hashes = _masked(words, mask)
        at = np.flatnonzero(near[hashes >> np.uint64(65 - len(near).bit_length())])
        low = np.searchsorted(sorted_hashes, hashes[at], side="left")
        count = np.searchsorted(sorted_hashes, hashes[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        ends = np.cumsum(count)
        for first in range(0, int(count.sum()), _HITS):
            hit = np.arange(first, min(first + _HITS, int(ends[-1])))
            run = np.searchsorted(ends, hit, side="right")
            yield at[run], places[low[run] + hit - (ends - count)[run]]

    def _close(self, words: np.ndarray, offsets: np.ndarray, gap: int, place: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Which pairs of equal words have a third one near and enough of them within reach."""
        room = self.span[self.owner[entry]] - gap
        third = np.zeros(len(place), dtype=bool)
        for step in range(1, int(room.max(initial=0)) + 1):
            for away in (-step, gap + step):
                third |= (step <= room) & (self.words.take(entry + away, mode="clip") == words.take(place + away, mode="clip"))
        left = np.flatnonzero(third)
        place, entry = place[left], entry[left]
        text, item, shift = np.searchsorted(offsets, place, side="right") - 1, self.owner[entry], place - entry
        first = np.maximum(np.maximum(self.offsets[item], offsets[text] - shift), entry - REACH)
        last = np.minimum(np.minimum(self.offsets[item + 1], offsets[text + 1] - shift), entry + REACH)
        pair = np.repeat(np.arange(len(left)), last - first)
        at = np.arange(len(pair)) + (first - np.cumsum(last - first) + (last - first))[pair]
        equal = np.bincount(pair, self.words[at] == words[at + shift[pair]], len(left))
        return left[equal >= self.needed[item]]

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places (in the texts, in the benchmark) around which both may overlap."""
        for run in self.runs:
            yield from self._shared(words, *run)
        for gap, pair in enumerate(self.pairs, 1):
            for place, entry in self._shared(words, *pair):
                close = self._close(words, offsets, gap, place, entry)
                yield place[close], entry[close]

    def overlaps(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Verified overlaps: text, item, equal words and the item's words."""
        seen = set()
        for places, entries in self.hits(words, offsets):
            texts = np.searchsorted(offsets, places, side="right") - 1
            for text, item, shift in set(zip(texts.tolist(), self.owner[entries].tolist(), (places - entries).tolist(), strict=True)) - seen:
                seen.add((text, item, shift))
                first = max(int(self.offsets[item]), int(offsets[text]) - shift)
                last = min(int(self.offsets[item + 1]), int(offsets[text + 1]) - shift)
                equal = _most_within_reach(self.words[first:last] == words[first + shift : last + shift])
                if equal >= self.needed[item]:
                    yield text, item, equal, int(self.offsets[item + 1] - self.offsets[item])
        for length in {int(self.offsets[n + 1] - self.offsets[n]) for n in self.short.values()}:
            hashes = _masked(words, "1" * length)
            for place in np.flatnonzero(np.isin(hashes, np.array(list(self.short), dtype=np.uint64))).tolist():
                text = int(np.searchsorted(offsets, place, side="right")) - 1
                item = self.short[int(hashes[place])]
                if place + length <= offsets[text + 1] and self.offsets[item + 1] - self.offsets[item] == length:
                    yield text, item, length, length


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """The benchmark's items, read through the driver a block at a time."""
    items, words, lengths = [], [], []
    for row in benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).toLocalIterator():
        for _, data, offsets in text_slices(pa.array([row.text], pa.string())):
            hashes, _ = word_hashes(data, offsets)
            items.append(row.id)
            words.append(hashes)
            lengths.append(len(hashes))
        if sum(lengths) >= block_words:
            yield np.concatenate(words), np.cumsum([0, *lengths]), items
            items, words, lengths = [], [], []
    if items:
        yield np.concatenate(words), np.cumsum([0, *lengths]), items


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 13,
    min_share: float = 0.7,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``contaminated`` and ``overlaps``.

    ``overlaps`` lists each benchmark item found with the largest number of
    equal words in place, ordered by item.  An item counts when ``min_words``
    words, or the share ``min_share`` of a shorter item, are equal in place
    within ``REACH`` places.  All such items are found.  Items shorter than the shortest mask must occur whole.  Null and empty
    texts, and all texts when the benchmark is empty, overlap with nothing;
    items that are null or empty are never found.  Repeated rows keep their rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType.simpleString()
    found_type = f"array<struct<item:{item_type},equal_words:bigint,item_words:bigint>>"
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(benchmark, item_col, item_text_col, block_words)]
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast(found_type).alias("found"))
    for sent in blocks:
        columns = ["id", "found"] if sent is blocks[-1] else ["id", "text", "found"]

        def compared(batches: Iterator[pd.DataFrame], sent=sent, columns=columns) -> Iterator[pd.DataFrame]:
            block = _Block(*sent.value, min_words, min_share)
            for batch in batches:
                best: list[dict] = [{} for _ in range(len(batch))]
                for first, data, offsets in text_slices(pa.array(batch["text"], pa.string(), from_pandas=True)):
                    for text, item, equal, size in block.overlaps(*word_hashes(data, offsets)):
                        best[first + text][item] = max((equal, size), best[first + text].get(item, (0, 0)))
                before = [[] if old is None else list(old) for old in batch["found"]]
                batch["found"] = [
                    old + [{"item": block.items[item], "equal_words": equal, "item_words": size} for item, (equal, size) in new.items()]
                    for old, new in zip(before, best, strict=True)
                ]
                yield batch[columns]

        found = found.mapInPandas(compared, found.select(*columns).schema)
    overlaps = F.array_sort(F.coalesce("found", F.array().cast(found_type)))
    return found.select(F.col("id").alias(id_col), (F.size(overlaps) > 0).alias("contaminated"), overlaps.alias("overlaps"))


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 13,
    min_share: float = 0.7,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts hold no benchmark item; see :func:`benchmark_overlaps`.

    Rows go or stay by their own texts, in the pass that compares them, so
    nothing is shuffled.
    """
    context = docs.sparkSession.sparkContext
    for sent in [context.broadcast(block) for block in _blocks(benchmark, item_col, item_text_col, block_words)]:

        def clean(sent=sent) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
            block = _Block(*sent.value, min_words, min_share)

            def without(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
                found = [text for text, *_ in block.overlaps(*word_hashes(data, offsets))]
                return ~np.isin(np.arange(len(offsets) - 1), found)

            return without

        docs = rows_kept(docs, text_col, clean)
    return docs
