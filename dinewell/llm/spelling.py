"""Group words that are spellings of each other.

Two words are near if one edit turns one into the other: a letter inserted,
deleted or replaced.  Comparing all words is out of the question, and so is
writing down every edit of every word.  Letters are therefore reduced to a few
symbols.  One edit of a word is at most one edit of its reduced word, and with
so few symbols all edits of a reduced word can be generated and looked up among
the reduced words there are.  Words that meet there are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.llm.buffers import mix, powers
from dinewell.llm.membership import bits_of, may_hold
from dinewell.operators.joins import checkpointed

#: Latin letters with and without accents; A-Z are in lower case before.
LETTER = "[a-zÀ-ÿ]"
#: Symbols that letters are reduced to.
SYMBOLS = 8
#: Different words that a task counts before it passes them on.
_COUNTED = 500_000
#: Steps of pointer doubling: no chain of forms is longer than 2**6, since counts at least double along it.
_DOUBLINGS = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def text_words(text: str | None, min_length: int = 1) -> list[str]:
    """The longest runs of letters in a text, with A-Z in lower case; none for null."""
    lower = (text or "").encode().lower().decode()  # bytes know only A-Z as capitals
    return re.findall(f"{LETTER}{{{min_length},}}", lower)


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of enough characters that all texts together hold often enough, as ``word`` and ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(text_words(text.as_py(), min_length))
                if len(counts) > _COUNTED:
                    yield passed_on(counts)
                    counts = Counter()
        yield passed_on(counts)

    def passed_on(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    counts = docs.select(text_col).mapInArrow(counted, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class _Reduced:
    """Words in few symbols, all in one array, with the number of each word."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        lengths = np.array([len(word) for word in words], dtype=np.int64)
        self.symbols = (letters * _STEP >> np.uint64(40)) % np.uint64(SYMBOLS)
        self.word = np.repeat(np.arange(len(words)), lengths)
        self.last = np.cumsum(lengths) - 1
        place = np.arange(len(letters)) - (self.last - lengths + 1)[self.word]
        weights = powers(int(lengths.max(initial=0)) + 1, _STEP)
        self.weight, self.end_weight = weights[place], weights[lengths]
        terms = (self.symbols + np.uint64(1)) * self.weight
        total = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])
        begin = total[self.last - lengths + 1]
        self.before = total[:-1] - begin[self.word]
        self.upto = self.before + terms
        self.sums = total[self.last + 1] - begin

    def codes(self) -> np.ndarray:
        return mix(self.sums)

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the words and codes of what one edit makes of them, each code once for a word."""
        whole, symbols = self.sums[self.word], self.symbols
        yield np.arange(len(self.sums)), mix(self.sums)
        following = np.append(symbols[1:], np.uint64(SYMBOLS))
        following[self.last] = SYMBOLS
        single = np.flatnonzero(symbols != following)  # of equal symbols in a row only the last is deleted
        yield self.word[single], mix(self.before + (whole - self.upto) * _BACK)[single]
        for symbol in range(SYMBOLS):
            number, other = np.uint64(symbol + 1), np.flatnonzero(symbols != symbol)
            yield self.word[other], mix(self.before + number * self.weight + whole - self.upto)[other]
            yield self.word[other], mix(self.before + number * self.weight + (whole - self.before) * _STEP)[other]
            yield np.arange(len(self.sums)), mix(self.sums + number * self.end_weight)


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that one edit turns into each other, in both directions.

    ``words`` has distinct values in ``word`` and their counts in ``n``; the
    pairs hold ``word``, ``n``, ``near`` and ``near_n``.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _Reduced(batch.column("word").to_pylist()).codes()
            yield pa.RecordBatch.from_pydict({"word": batch.column("word"), "n": batch.column("n"), "code": _signed(codes)})

    coded = checkpointed(words.select("word", "n").mapInArrow(code, "word string, n bigint, code bigint"))
    sent = words.sparkSession.sparkContext.broadcast(bits_of(coded, "code"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reduced = _Reduced(batch.column("word").to_pylist())
            codes = reduced.codes()
            for word, edited in reduced.edits():
                known = np.flatnonzero(may_hold(sent.value, edited))
                yield pa.RecordBatch.from_pydict({"code": _signed(codes[word[known]]), "near_code": _signed(edited[known])})

    one_of_each = coded.groupBy("code").agg(F.min("word").alias("word"))
    meeting = one_of_each.select("word").mapInArrow(meet, "code bigint, near_code bigint")
    others = coded.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = coded.join(meeting, "code").join(others, "near_code")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def spelling_groups(words: DataFrame) -> DataFrame:
    """Each word with its usual form and the form that its chain of forms ends in.

    ``words`` has distinct values in ``word`` and their counts in ``n``.  Adds
    ``n_near`` (how many near words there are), ``form`` and ``form_n`` (the
    near word that occurs most and at least twice as often, ties to the first
    in code-point order; null if there is none) and ``root`` (the last form
    reached from the word, or the word itself).  An empty table gives no rows.
    """
    words = checkpointed(words.select("word", "n"))
    first = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best"))
    usual = -F.col("best.order") >= 2 * F.col("n")
    found = checkpointed(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, F.col("best.form")).alias("form"),
            F.when(usual, -F.col("best.order")).alias("form_n"),
        )
    )
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(_DOUBLINGS):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = checkpointed(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
