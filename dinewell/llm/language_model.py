"""Score texts by prediction by partial matching, and by word frequencies.

The model is a trie of byte contexts.  A byte is predicted from the longest
context seen in training; if it never followed that context, the model pays
for an escape and asks the next shorter one, where all bytes that the longer
context knows are excluded.  What may be excluded is fixed once training ends,
so each context stores its totals after exclusion and scoring is table lookups
over whole batches of texts.  Each different byte that followed a context takes
half a count from its own and gives it to the escape.

The trie holds all sequences of bytes seen in training, so it grows with the
corpus.  The most frequent sequences and words are looked up in a table of
bounded size that every task holds.  The others are joined: the trie is dealt
out by the last three bytes of the contexts, which keeps each context, its
longer ones and their bytes in one task, and each task scores the sequences
that were asked of its part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinewell.llm.buffers import text_slices, word_hashes
from dinewell.operators.joins import checkpointed

ORDER = 5
#: Contexts up to this length are few; every task knows them all.
SHORT = 2
#: Sequences that one task scores or learns from, about.
PART_ROWS = 1 << 20
#: Sequences of bytes, and words, that are sent to every task at most.
ROOM = 2_000_000
#: The key of the token that ends each text.
END_OF_TEXT = 0
_BYTES, _WORDS = 0, 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Table:
    """Finds the places of 64-bit keys in an array of distinct ones."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(4, int(len(keys)).bit_length() + 1)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, -1, dtype=np.int32)
        left, step = np.arange(len(keys), dtype=np.int32), 0
        while len(left):
            slots = self._slots(keys[left], step)
            free = self.slots[slots] < 0
            self.slots[slots[free]] = left[free]
            left, step = left[self.slots[slots] != left], step + 1
        self.steps = step

    def _slots(self, keys: np.ndarray, step: int) -> np.ndarray:
        return (((keys * _SPREAD) >> self.shift).astype(np.int64) + step) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 where it is missing."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys)) if len(self.keys) else np.zeros(0, np.int64)
        for step in range(self.steps):
            at = self.slots[self._slots(keys[left], step)]
            same = (at >= 0) & (self.keys[at] == keys[left])
            found[left[same]] = at[same]
            left = left[(at >= 0) & ~same]
            if not len(left):
                break
        return found


def byte_sequences(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``order`` bytes before it as one number, and the offsets of the texts.

    A-Z count as a-z.  A text starts after zero bytes and ends with one.
    """
    texts = len(offsets) - 1
    number = np.repeat(np.arange(texts), np.diff(offsets))
    padded = np.zeros(len(data) + (order + 1) * texts + order, dtype=np.uint64)
    padded[np.arange(len(data)) + order + (order + 1) * number] = _LOWER[data]
    size = len(data) + (order + 1) * texts
    keys = np.zeros(size, dtype=np.uint64)
    for place in range(order + 1):
        keys = (keys << np.uint64(8)) | padded[place : place + size]
    starts = offsets + (order + 1) * np.arange(texts + 1)
    scored = np.ones(size, dtype=bool)
    if texts:
        behind = (starts[1:, None] - np.arange(1, order + 1)).ravel()  # zeros before the next text
        scored[behind] = False
    return keys[scored], offsets + np.arange(texts + 1)


def _last(length: int) -> np.uint64:
    """The bits of the last ``length`` bytes of a sequence."""
    return np.uint64((1 << (8 * length)) - 1)


class ByteModel:
    """The trie of byte contexts, from the counts of its longest sequences.

    ``shorter`` is the model of all shorter contexts, if ``sequences`` are only
    those of some contexts one byte longer than its longest.
    """

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: ByteModel | None = None):
        self.sequences, self.counts, self.order, self.shorter = sequences, counts, order, shorter

    @cached_property
    def levels(self) -> list[dict]:
        """For each context length from the longest down: sequences, contexts and their totals.

        ``rest_total`` and ``rest_kinds`` of a context are the count and the
        number of the bytes that the next shorter context adds to it.
        """
        below = self.shorter.levels if self.shorter else []
        levels, keys, counts = [], self.sequences, self.counts.astype(np.float64)
        for length in range(self.order, self.shorter.order if self.shorter else -1, -1) if len(keys) else ():
            keys, place = np.unique(keys & _last(length + 1), return_inverse=True)
            counts = np.bincount(place, counts, len(keys))
            contexts, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(owner, counts), np.bincount(owner)
            levels.append({"length": length, "sequences": Table(keys), "counts": counts, "contexts": Table(contexts), "total": total, "kinds": kinds, "owner": owner})
        for longer, level in pairwise(levels + below[:1]):
            known = np.bincount(longer["owner"], level["counts"][level["sequences"].find(longer["sequences"].keys & _last(level["length"] + 1))])
            context = level["contexts"].find(longer["contexts"].keys & _last(level["length"]))
            longer["rest_total"], longer["rest_kinds"] = level["total"][context] - known, level["kinds"][context] - longer["kinds"]
        return levels + below

    def log_probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """log10 of the chance of each sequence's last byte after the others."""
        result, open_ = np.zeros(len(sequences)), np.ones(len(sequences), dtype=bool)
        above = np.full(len(sequences), -1)  # the longer context that excludes bytes
        for number, level in enumerate(self.levels):
            own = sequences & _last(level["length"] + 1)
            context, place = level["contexts"].find(own >> np.uint64(8)), level["sequences"].find(own)
            total, kinds = level["total"][context], level["kinds"][context]
            if number:
                longer = self.levels[number - 1]
                total = np.where(above >= 0, longer["rest_total"][above], total)
                kinds = np.where(above >= 0, longer["rest_kinds"][above], kinds)
            known = open_ & (context >= 0)
            hit = known & (place >= 0)
            result[hit] += np.log10((level["counts"][place[hit]] - 0.5) / total[hit])
            escape = known & ~hit & (kinds > 0)
            result[escape] += np.log10(0.5 * kinds[escape] / total[escape])
            open_ &= ~hit
            above = np.where(context >= 0, context, -1)
        never = max(1, 256 - len(self.levels[-1]["counts"])) if self.levels else 256
        result[open_] -= np.log10(never)
        return result


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, place = np.unique(keys, return_inverse=True)
    return different, np.bincount(place, counts, len(different)).astype(np.int64)


def training_counts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Counts (kind, key, count) of byte sequences and of words in the column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {kind: [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] for kind in (_BYTES, _WORDS)}
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text"), 4 << 20):
                words, _ = word_hashes(data, offsets)
                words = np.concatenate([words, np.full(len(offsets) - 1, END_OF_TEXT, np.uint64)])
                for kind, keys in ((_BYTES, byte_sequences(data, offsets, order)[0]), (_WORDS, words)):
                    different, counts = np.unique(keys, return_counts=True)
                    held[kind].append((different, counts))
                    if len(held[kind]) > 8:
                        held[kind] = [_summed(*map(np.concatenate, zip(*held[kind], strict=True)))]
        for kind, parts in held.items():
            keys, counts = _summed(*map(np.concatenate, zip(*parts, strict=True)))
            for first in range(0, len(keys), 1 << 18):
                part = slice(first, first + (1 << 18))
                size = len(keys[part])
                yield pa.RecordBatch.from_pydict({"kind": np.full(size, kind, np.int32), "key": keys[part].view(np.int64), "count": counts[part]})

    counts = texts.select("text").mapInArrow(counted, "kind int, key bigint, count bigint")
    return counts.groupBy("kind", "key").agg(F.sum("count").alias("count"))


def _least_level(counts: DataFrame, kind: int, room: int) -> int:
    """The lowest level of counts from which on ``kind`` has at most ``room`` keys."""
    levels = counts.where(F.col("kind") == kind).groupBy("level").agg(F.count("*").alias("keys")).orderBy(F.desc("level")).collect()
    held, least = 0, 1 << 30
    for row in levels:
        held += row["keys"]
        if held > room:
            break
        least = row["level"]
    return least


def _arrays(found: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    held = found.select("key", value).toArrow()
    return held["key"].to_numpy().view(np.uint64), held[value].to_numpy()


def _frequent_sequences(counts: DataFrame, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent byte sequences and the logarithms of their chances."""
    sequences = counts.where(F.col("kind") == _BYTES).withColumn("context", F.shiftrightunsigned("key", 8))
    totals = sequences.groupBy("context").agg(F.sum("count").alias("total"))
    frequent = sequences.where(F.col("level") >= _least_level(counts, _BYTES, room)).join(totals, "context")
    return _arrays(frequent.withColumn("log", F.log10((F.col("count") - 0.5) / F.col("total"))), "log")


def _sequence_chances(counts: DataFrame, asked: DataFrame, parts: int, order: int) -> DataFrame:
    """``log``, the logarithm of its chance, for each byte sequence ``key`` in ``asked``, from all that were counted."""
    sequences = counts.where(F.col("kind") == _BYTES).select("key", "count")
    short = min(SHORT, order)
    few = sequences.groupBy(F.col("key").bitwiseAND(F.lit(int(_last(short + 1)))).alias("key")).agg(F.sum("count").alias("count"))
    shorter = counts.sparkSession.sparkContext.broadcast(ByteModel(*_arrays(few, "count"), short))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        held += [(batch.column("key").to_numpy().view(np.uint64), batch.column("count").to_numpy()) for batch in batches]
        keys, times = map(np.concatenate, zip(*held, strict=True))
        wanted = keys[times == 0]  # sequences of the training texts have counts
        if len(wanted):
            model = ByteModel(keys[times > 0], times[times > 0], order, shorter.value)
            yield pa.RecordBatch.from_pydict({"key": wanted.view(np.int64), "log": model.log_probabilities(wanted)})

    # a context of three bytes has at most 2**24 sequences, whatever the size of the corpus
    context = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(int(_last(SHORT + 1))))
    both = sequences.union(asked.select("key", F.lit(0).cast("bigint").alias("count")))
    return both.repartition(parts, context).mapInArrow(scored, "key bigint, log double")


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """One row per row of ``docs``: how likely its text is after training on the rows where ``train`` holds.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those
    seen in training, ``train_tokens`` all training tokens.  ``base_score`` adds
    up log10((c + 0.5) / (N + 0.5 (V + 1))) over the tokens; ``score`` is the
    byte model's log10 probability of the text with its end.  A null or empty
    text is only its end.  Rows where ``train`` is null don't train.  Without
    training text every byte is equally likely.  Repeated rows keep their rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    # levels are eighths of a power of two, so there are a few hundred at most
    level = F.floor(8 * F.log2("count")).cast("int")
    counts = checkpointed(training_counts(rows.where("train"), order).withColumn("level", level))
    sums = {row.kind: row for row in counts.groupBy("kind").agg(F.sum("count").alias("total"), F.count("*").alias("kinds")).collect()}
    total, kinds = (sums[_WORDS].total, sums[_WORDS].kinds) if sums else (0, 0)
    scale = total + 0.5 * (kinds + 1)
    least = _least_level(counts, _WORDS, ROOM)
    words = counts.where(F.col("kind") == _WORDS).withColumn("log", F.log10((F.col("count") + 0.5) / F.lit(scale)))
    context = docs.sparkSession.sparkContext
    known_words = context.broadcast(_arrays(words.where(F.col("level") >= least), "log"))
    known_sequences = context.broadcast(_frequent_sequences(counts, ROOM))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [(Table(keys), np.append(logs, 0.0)) for keys, logs in (known_words.value, known_sequences.value)]
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                texts = len(offsets) - 1
                hashes, shares = word_hashes(data, offsets)
                hashes = np.insert(hashes, shares[1:], np.uint64(END_OF_TEXT))
                shares = shares + np.arange(texts + 1)
                found = []
                for (table, logs), keys, bounds in zip(tables, (hashes, byte_sequences(data, offsets, order)[0]), (shares, offsets + np.arange(texts + 1)), strict=True):
                    place = table.find(keys)
                    other = np.concatenate([[0], np.cumsum(place < 0)])[bounds]
                    others = pa.ListArray.from_arrays(pa.array(other, pa.int32()), pa.array(keys[place < 0].view(np.int64)))
                    found.append((np.add.reduceat(logs[place], bounds[:-1]), others))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column("id").slice(first, texts),
                        "train": batch.column("train").slice(first, texts),
                        "row": np.arange(number, number + texts),
                        "n_tokens": np.diff(shares),
                        "base_part": found[0][0],
                        "part": found[1][0],
                        "words": found[0][1],
                        "sequences": found[1][1],
                    }
                )
                number += texts

    schema = f"id {id_type}, train boolean, row bigint, n_tokens bigint, base_part double, part double, words array<bigint>, sequences array<bigint>"
    scores = checkpointed(rows.mapInArrow(scored, schema))
    others = [scores.select("row", F.lit(kind).alias("kind"), F.explode(name).alias("key")) for kind, name in ((_WORDS, "words"), (_BYTES, "sequences"))]
    size = scores.agg(F.sum(F.size("sequences"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (size + (sums[_BYTES].kinds if sums else 0)) // PART_ROWS)
    chances = _sequence_chances(counts, others[1].select("key").distinct(), parts, order).withColumn("kind", F.lit(_BYTES))
    rare = words.where(F.col("level") < least).select("kind", "key", "log").unionByName(chances)
    is_word = F.col("kind") == _WORDS
    rest = others[0].union(others[1]).join(rare, ["kind", "key"], "left").groupBy("row").agg(
        F.sum(F.when(is_word, F.coalesce("log", F.log10(F.lit(0.5 / scale))))).alias("base_rest"),
        F.sum(F.when(~is_word, F.col("log"))).alias("rest"),
        F.count(F.when(is_word & F.col("log").isNull(), 1)).alias("new"),
    )
    zero = F.lit(0.0)
    return scores.drop("words", "sequences").join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "train",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("new", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_part") + F.coalesce("base_rest", zero)).alias("base_score"),
        (F.col("part") + F.coalesce("rest", zero)).alias("score"),
    )
