"""Find word sequences that occur together far more often than their parts apart.

Phrases are mined set by set.  The first relation holds every occurrence of a
word, sorted by piece of text and position, and is stored once.  Occurrences of
longer phrases come from merging it with itself one position further on.  They
are counted in groups, and only those in frequent groups are extended by
another word.

Both sides of each merge are sorted alike and lie in the same blocks, so it
needs no shuffle; only the counts of different phrases are exchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinewell.llm.buffers import mix, powers, text_slices
from dinewell.llm.membership import bits_of, may_hold
from dinewell.operators.joins import checkpointed
from dinewell.operators.ranking import top_k_per_group

#: Text in a stored block.
BLOCK_BYTES = 1 << 19
#: Phrase occurrences, and different words of blocks, that a task counts at once.
COUNTED, COUNTED_WORDS = 1 << 20, 1 << 18
UNKNOWN_LANGUAGE = "und"

_PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_APART = _PIECE_END | np.isin(np.arange(256), list(b" \t"))
_SYMBOL = np.random.default_rng(40_009).integers(1, 1 << 63, 256, dtype=np.uint64)
_SYMBOL[65:91] = _SYMBOL[97:123]  # A-Z count as a-z
_SYMBOL[_APART] = 0
_PACKED = ["words", "places", "joined"]
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _language_code(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _occurrences(data: np.ndarray, offsets: np.ndarray, languages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts in order.

    Returns for each the code of language and word, whether the next word
    follows in the same piece, the number of its text, and where it begins and ends.
    """
    apart = _APART[data]
    opens, ends = np.ones(len(data) + 1, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
    opens[1:-1], ends[:-1] = apart[:-1], _PIECE_END[data]
    opens[offsets] = ends[offsets] = True
    begin = np.flatnonzero(opens[:-1] & ~apart)
    if not len(begin):
        return (np.zeros(0, np.uint64), np.zeros(0, bool), *(np.zeros(0, np.int64),) * 3)
    lengths = np.diff(begin, append=len(data))
    place = np.arange(begin[0], len(data)) - np.repeat(begin, lengths)
    codes = np.add.reduceat(_SYMBOL[data[begin[0] :]] * powers(int(lengths.max()))[place], begin - begin[0])
    text = np.searchsorted(offsets, begin, side="right") - 1
    by_text = np.array([_language_code(lang) for lang in languages], dtype=np.uint64)
    piece = np.cumsum(ends)[begin]
    joined = np.append(piece[1:] == piece[:-1], False)
    stops = np.flatnonzero(np.append(apart, True) | opens)
    return mix(codes ^ by_text[text]), joined, text, begin, stops[np.searchsorted(stops, begin, side="right")]


def _vocabulary(codes: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray, data: np.ndarray, languages: list[str]) -> tuple:
    """The different words of some texts: codes, languages, spellings and counts."""
    words, first, counts = np.unique(codes, return_index=True, return_counts=True)
    content = data.tobytes().lower()
    spelled = [content[a:b].decode() for a, b in zip(begin[first].tolist(), end[first].tolist(), strict=True)]
    return words, np.array([languages[n] for n in text[first].tolist()], dtype=object), np.array(spelled, dtype=object), counts


def _packed(codes: np.ndarray, joined: np.ndarray) -> list[pa.Array]:
    """One stored block: its different words, which of them stands at each place, and whether another follows."""
    words, places = np.unique(codes, return_inverse=True)
    small = places.astype(np.uint16 if len(words) <= 1 << 16 else np.uint32)
    return [pa.array([part.tobytes()], pa.binary()) for part in (words, small, np.packbits(joined))]


def _unpacked(words: pa.Buffer, places: pa.Buffer, joined: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(words, np.uint64)
    codes = words[np.frombuffer(places, np.uint16 if len(words) <= 1 << 16 else np.uint32)]
    return codes, np.unpackbits(np.frombuffer(joined, np.uint8), count=len(codes)).view(bool)


def _vocabulary_rows(parts: list[tuple]) -> pa.RecordBatch:
    words, languages, spelled, counts = map(np.concatenate, zip(*parts, strict=True))
    different, first, group = np.unique(words, return_index=True, return_inverse=True)
    total = np.bincount(group, counts, len(different)).astype(np.int64)
    values = {"word": pa.array(different.view(np.int64)), "lang": pa.array(languages[first], pa.string()), "text": pa.array(spelled[first], pa.string())}
    return pa.RecordBatch.from_pydict({name: pa.nulls(len(different), pa.binary()) for name in _PACKED} | values | {"n": pa.array(total)})


def word_relation(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every word occurrence of the texts, sorted by piece and position, in blocks, stored in the checkpoint folder.

    A block holds its different words' codes (``words``), which of them stands
    at each place (``places``), and whether another follows in the same piece
    (``joined``).  No text lies in two blocks.
    Rows without a block tell how often a word occurs in some of them: its code
    (``word``), ``lang``, ``text`` and ``n``.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for first, data, offsets in text_slices(batch.column("text"), BLOCK_BYTES):
                here = languages[first : first + len(offsets) - 1]
                codes, joined, text, begin, end = _occurrences(data, offsets, here)
                stored = dict(zip(_PACKED, _packed(codes, joined), strict=True))
                nothing = {name: pa.nulls(1, kind) for name, kind in (("word", pa.int64()), ("lang", pa.string()), ("text", pa.string()), ("n", pa.int64()))}
                yield pa.RecordBatch.from_pydict(stored | nothing)
                parts.append(_vocabulary(codes, text, begin, end, data, here))
                size += len(parts[-1][0])
                if size >= COUNTED_WORDS:
                    yield _vocabulary_rows(parts)
                    parts, size = [], 0
        if parts:
            yield _vocabulary_rows(parts)

    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    schema = "words binary, places binary, joined binary, word bigint, lang string, text string, n bigint"
    return checkpointed(texts.mapInArrow(blocks, schema))


def _phrase_codes(words: list[np.ndarray]) -> np.ndarray:
    """A code for each phrase, whose first, second and further words lie in one array each."""
    codes = words[0]
    for further in words[1:]:
        codes = mix(codes * _NEXT + further)
    return codes


def _runs(words: np.ndarray, length: int) -> list[np.ndarray]:
    """The first, second and further words of each run of ``length`` words; runs may cross pieces."""
    return [words[place : place + len(words) - length + 1] for place in range(length)]


def _word_columns(length: int) -> list[str]:
    return [f"w{place}" for place in range(1, length + 1)]


def _longer_groups(relation: DataFrame, shorter: DataFrame, length: int, min_count: int) -> DataFrame:
    """Phrases of ``length`` words that occur often enough, from the occurrences of frequent ones a word shorter."""
    sent = relation.sparkSession.sparkContext.broadcast(bits_of(shorter, "code"))
    columns = _word_columns(length)

    def merged(words: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """Where two occurrences of frequent shorter phrases, one position apart in a piece, make a longer one."""
        frequent = may_hold(sent.value, _phrase_codes(_runs(words, length - 1)))
        whole = frequent[:-1] & frequent[1:]
        for place in range(length - 1):
            whole &= joined[place : place + len(whole)]
        return np.flatnonzero(whole)

    def grouped(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        words = list(map(np.concatenate, zip(*parts, strict=True)))
        _, first, counts = np.unique(_phrase_codes(words), return_index=True, return_counts=True)
        together = np.argsort(words[0][first])  # rows that share a word take less room side by side
        first, counts = first[together], counts[together]
        return pa.RecordBatch.from_arrays([*(pa.array(column[first].view(np.int64)) for column in words), pa.array(counts)], [*columns, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                words, joined = _unpacked(*(batch.column(name)[row].as_buffer() for name in _PACKED))
                if len(words) < length:
                    continue
                at = merged(words, joined)
                parts.append(tuple(words[at + place] for place in range(length)))
                size += len(at)
                if size >= COUNTED:
                    yield grouped(parts)
                    parts, size = [], 0
        if parts:
            yield grouped(parts)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _phrase_codes([batch.column(name).to_numpy().view(np.uint64) for name in columns])
            yield batch.append_column("code", pa.array(codes.view(np.int64)))

    schema = ", ".join(f"{name} bigint" for name in (*columns, "n"))
    counts = relation.where("words IS NOT NULL").select(*_PACKED).mapInArrow(count, schema).groupBy(*columns)
    frequent = counts.agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return checkpointed(frequent.mapInArrow(coded, f"{schema}, code bigint"))


def _with_part(phrases: DataFrame, groups: DataFrame, first: int, length: int, **values: str) -> DataFrame:
    """Add columns of the group of ``length`` words that a phrase holds from word ``first`` on, under new names."""
    own, new = _word_columns(length), [f"w{first + place}" for place in range(length)]
    part = groups.select(*(F.col(a).alias(b) for a, b in zip(own, new, strict=True)), *(F.col(column).alias(name) for name, column in values.items()))
    return phrases.join(part, new)


def _scored(groups: dict[int, DataFrame], length: int) -> DataFrame:
    """Phrases of one length with spelling and the score of their weakest cut."""
    phrases = groups[length].withColumnRenamed("n", "a")
    for place in range(1, length + 1):
        extra = {"lang": "lang"} if place == 1 else {}
        phrases = _with_part(phrases, groups[1], place, 1, **{f"text{place}": "text", f"n{place}_1": "n"}, **extra)
    for size in range(2, length):
        for first in (1, length - size + 1):
            phrases = _with_part(phrases, groups[size], first, size, **{f"n{first}_{size}": "n"})

    def cut(after: int) -> Column:
        left, right = F.col(f"n1_{after}"), F.col(f"n{after + 1}_{length - after}")
        exact = lambda value: value.cast("decimal(19,0)")
        score = F.call_function("div", exact(F.col("a")) * exact(F.col("a")) * F.lit(1_000_000).cast("decimal(7,0)"), exact(left) * exact(right))
        return F.struct(score.alias("score"), F.lit(after).alias("after"), left.alias("l"), right.alias("r"))

    weakest = F.array_min(F.array(*map(cut, range(1, length))))
    spelled = F.concat_ws(" ", *(f"text{place}" for place in range(1, length + 1)))
    return phrases.select(*_word_columns(length), "lang", spelled.alias("phrase"), "a", weakest.alias("weakest"))


def _without_parts(phrases: DataFrame, groups: dict[int, DataFrame], length: int, longest: int, percent: int) -> DataFrame:
    """Drop phrases that mostly occur as part of one longer phrase."""
    columns = _word_columns(length)
    for longer in range(length + 1, longest + 1):
        for first in range(1, longer - length + 2):
            inside = [F.col(f"w{first + place}").alias(name) for place, name in enumerate(columns)]
            around = groups[longer].select(*inside, F.col("n").alias("longer")).groupBy(*columns).agg(F.max("longer").alias("longer"))
            phrases = phrases.join(around, columns, "left").where((F.col("longer") * 100 < F.col("a") * percent) | F.col("longer").isNull()).drop("longer")
    return phrases


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, min_count: int = 10, percent: int = 50, top: int = 2000
) -> DataFrame:
    """The strongest phrases of 2 to ``longest`` words in each language.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs; A-Z count as a-z.  A phrase needs ``min_count``
    occurrences (``a``).  Cut in two parts that occur ``l`` and ``r`` times, it
    scores ``1000000 * a * a / (l * r)``, rounded down; its weakest cut counts,
    the first of several.  Phrases go that have ``percent`` of their occurrences
    inside one longer phrase.  Each language keeps its first ``top`` by score,
    ``a`` and phrase, numbered from 1 in ``rank``; ``n`` counts all its words.

    Null texts are empty, null languages are ``und``, repeated rows count each
    time, other columns are ignored, and an empty table gives no rows.
    """
    relation = word_relation(docs, text_col, lang_col)
    found = relation.where("word IS NOT NULL").groupBy(F.col("word").alias("code"))
    words = checkpointed(found.agg(F.min("lang").alias("lang"), F.min("text").alias("text"), F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = {1: words.where(F.col("n") >= min_count).withColumn("w1", F.col("code"))}
    for length in range(2, longest + 1):
        groups[length] = _longer_groups(relation, groups[length - 1], length, min_count)
    kept = [_without_parts(_scored(groups, length), groups, length, longest, percent).select("lang", "phrase", "a", "weakest.*") for length in range(2, longest + 1)]
    phrases = kept[0]
    for longer in kept[1:]:
        phrases = phrases.unionByName(longer)
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    best = top_k_per_group(phrases, ["lang"], order, top, salt_cols=["phrase"])
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
