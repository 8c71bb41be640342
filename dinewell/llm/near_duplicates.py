"""Group documents that share most of their word shingles.

Each document's set of shingles gets a MinHash signature.  Documents whose
signatures agree in a whole band are candidates.  A sequential Bayesian test
compares candidates batch by batch of the signature and drops a pair as soon
as the posterior chance that it is similar enough falls below a chosen miss
probability.  What remains is confirmed on the full sets.

Documents with equal sets count as one from the start.  In a bucket of
candidates each document is first compared with the bucket's smallest id, so a
large group of copies needs about one comparison per copy and band.  Documents
left outside that id's group then meet all others of their buckets.  They do so
in blocks of bounded size inside tasks, which return the links that join groups
and no row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.llm.buffers import mix, powers, text_slices, word_hashes
from dinewell.operators.components import connected_components
from dinewell.operators.joins import checkpointed, join_small

#: With these bands a pair of similarity 0.8 is missed with a chance of about two in a million.
BANDS, BAND_ROWS = 44, 6
BATCH = 66
MISS = 1e-6
BROADCAST_ROWS = 1_000_000
#: A block holds about this many rows, or shingles, on each side.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 2_000_000

_SIZE = BANDS * BAND_ROWS
_draws = np.random.default_rng(7)
_FACTORS = _draws.integers(0, 1 << 32, _SIZE, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draws.integers(0, 1 << 32, _SIZE, dtype=np.uint32)
_STEP = np.uint64(0xA0761D6478BD642F)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text that has words.

    A text with fewer words than a shingle has one shingle, the whole text.
    """
    factors = powers(words + 1, _STEP)[1:]
    for first, data, offsets in text_slices(column):
        hashes, places = word_hashes(data, offsets)
        count = max(0, len(hashes) - words + 1)
        shingles = np.zeros(count, dtype=np.uint64)
        for place, factor in enumerate(factors):
            shingles += hashes[place : place + count] * factor
        shingles = mix(shingles)
        for text, (start, end) in enumerate(zip(places[:-1].tolist(), places[1:].tolist(), strict=True)):
            if end - start >= words:
                yield first + text, np.unique(shingles[start : end - words + 1])
            elif end > start:
                yield first + text, mix(np.sum(hashes[start:end] * factors[: end - start], keepdims=True, dtype=np.uint64))


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SIZE, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(values), 512):
        np.minimum(least, (values[first : first + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row: id, number of shingles, a digest of the set, its band keys and signature bytes."""
    band_factors = powers(BAND_ROWS + 1, _STEP)[1:]
    band_numbers = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            counts, digests, bands, signatures = np.zeros(size, np.int64), [None] * size, [None] * size, [None] * size
            for row, shingles in shingle_sets(batch.column("text"), words):
                least = _signature(shingles)
                counts[row] = len(shingles)
                digests[row] = np.array([shingles.sum(), mix(shingles ^ _STEP).sum()], dtype=np.uint64).tobytes()
                bands[row] = mix((least.reshape(BANDS, BAND_ROWS) * band_factors).sum(axis=1) + band_numbers).view(np.int64)
                signatures[row] = least.astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "n_shingles": pa.array(counts),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_shingles bigint, digest binary, bands array<bigint>, signature binary"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(sketch, schema)


def least_matches(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """For each number of compared values, the matches a pair needs to stay.

    With a uniform prior, the posterior chance that the match rate is at least
    ``t`` after ``m`` matches of ``n`` is that of at most ``m`` successes in
    ``n + 1`` trials of chance ``t``.  Unequal values match by chance once in 256.
    """
    rate = threshold + (1 - threshold) / 256
    needed = []
    for compared in range(BATCH, _SIZE + 1, BATCH):
        chance, matches = 0.0, -1
        while chance < miss:
            matches += 1
            chance += math.comb(compared + 1, matches) * rate**matches * (1 - rate) ** (compared + 1 - matches)
        needed.append((compared, matches))
    return needed


def _with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (a, b) with the binary ``value`` of both ends as sa and sb."""
    return pairs.join(values.toDF("a", "sa"), "a").join(values.toDF("b", "sb"), "b").select("a", "b", "sa", "sb")


def _likely(pairs: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that pass the sequential test, with the number of equal signature values."""
    needed = least_matches(threshold)

    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[name]), np.uint8).reshape(-1, _SIZE) for name in ("sa", "sb"))
            alive, matches, before = np.arange(len(batch)), np.zeros(len(batch), np.int64), 0
            for compared, least in needed:
                matches[alive] += (left[alive, before:compared] == right[alive, before:compared]).sum(axis=1)
                alive, before = alive[matches[alive] >= least], compared
            yield batch[["a", "b"]].assign(matches=matches).iloc[alive]

    both = _with_values(pairs, signatures.select("id", F.col("signature").alias("value")))
    types = dict(pairs.dtypes)
    return both.mapInPandas(tested, f"a {types['a']}, b {types['b']}, matches bigint")


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The shingles of the documents (id, text) whose id is in ``ids``, as (id, value)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [b""] * batch.num_rows
            for row, found in shingle_sets(batch.column("text"), words):
                shingles[row] = found.tobytes()
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "value": pa.array(shingles, pa.binary())})

    rows = join_small(docs, ids, "id", "left_semi", BROADCAST_ROWS)
    return checkpointed(rows.mapInArrow(sets, f"id {dict(docs.dtypes)['id']}, value binary"))


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    percent = round(100 * threshold)
    types = dict(pairs.dtypes)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for left, right in zip(batch["sa"], batch["sb"], strict=True):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.loc[similar, ["a", "b"]]

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    both = _with_values(pairs, _full_sets(docs, wanted, words))
    return both.mapInPandas(compared, f"a {types['a']}, b {types['b']}")


def _blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Deal out members so that each one outside a group meets all of similar size in one block each.

    ``members`` has one row per ``home`` (a group) and ``id``; ``own`` is the
    member's present group.  Those of another group than ``home`` become rows
    with ``probe`` set, besides the row that every member has.  Sets whose
    similarity reaches the threshold lie at most one size level apart.
    """
    width = 1.001 * max(-math.log(threshold), 0.01)
    level = F.floor(F.log("n_shingles") / width).cast("int")
    members = members.select("home", "id", "own", level.alias("level"))
    probes = members.where("own <> home").withColumn("level", F.explode(F.sequence(F.col("level") - 1, F.col("level") + 1)))
    dealt = members.withColumn("probe", F.lit(False)).unionByName(probes.withColumn("probe", F.lit(True)))
    fit = F.greatest(F.lit(1), F.least(F.lit(BLOCK_ROWS), F.floor(BLOCK_SHINGLES / F.exp((F.col("level") + 2) * width))))
    blocks = lambda side: F.ceil(F.count_if(side) / fit).cast("int")
    grid = dealt.groupBy("home", "level").agg(blocks(F.col("probe")).alias("down"), blocks(~F.col("probe")).alias("across"))
    dealt = dealt.join(grid.where("down > 0 and across > 0"), ["home", "level"])
    sides = lambda probe, other: F.when(F.col("probe"), probe).otherwise(other)
    own = F.pmod(F.xxhash64("id"), sides(F.col("down"), F.col("across"))).cast("int")
    dealt = dealt.withColumn("met", F.explode(F.sequence(F.lit(0), sides(F.col("across"), F.col("down")) - 1)))
    return dealt.select("home", "level", sides(own, F.col("met")).alias("down"), sides(F.col("met"), own).alias("across"), "id", "own", "probe")


def _sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """The groups of a block's rows as numbers, its member rows, and each probe row with the members it has to meet.

    Of two probes, the one with the larger id meets the other.
    """
    owns, homes = block["own"].to_pandas(), block["home"].to_pandas()
    ranks, inside = pd.factorize(block["id"].to_pandas(), sort=True)[0], (owns == homes).to_numpy()
    probe = block["probe"].to_numpy()
    others = np.flatnonzero(~probe)
    return pd.factorize(owns)[0], others, ((row, inside[others] | (ranks[others] < ranks[row])) for row in np.flatnonzero(probe))


def _likely_members(blocks: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """The members (home, id) for which the sequential test leaves at least one partner of another group."""
    needed = least_matches(threshold)

    def tested(block: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(block["value"].to_pylist()), np.uint8).reshape(-1, _SIZE)
        groups, others, probes = _sides(block)
        found = np.zeros(len(block), dtype=bool)
        for row, meets in probes:
            alive, before = others[meets & (groups[others] != groups[row])], 0
            matches = np.zeros(len(alive), np.int64)
            for compared, least in needed:
                matches += (values[alive, before:compared] == values[row, before:compared]).sum(axis=1)
                stay = matches >= least
                alive, matches, before = alive[stay], matches[stay], compared
            found[alive] = True
            found[row] = len(alive) > 0
        return block.select(["home", "id"]).filter(pa.array(found))

    types = dict(blocks.dtypes)
    valued = blocks.join(signatures, "id").groupBy("home", "level", "down", "across")
    return valued.applyInArrow(tested, f"home {types['home']}, id {types['id']}").distinct()


def _block_links(blocks: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between similar members, enough to join all groups that a block shows to be linked."""
    percent = round(100 * threshold)

    def linked(block: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(value, np.uint64) for value in block["value"].to_pylist()]
        sizes = np.array([len(found) for found in shingles])
        distinct, codes = np.unique(np.concatenate(shingles), return_inverse=True)
        codes = np.split(codes, np.cumsum(sizes)[:-1])
        groups, others, probes = _sides(block)
        flat = np.concatenate([codes[row] for row in others])
        starts = np.cumsum(sizes[others]) - sizes[others]
        marked, left, right = np.zeros(len(distinct), np.int32), [], []
        for row, meets in probes:
            meets = meets & (groups[others] != groups[row])
            if not meets.any():
                continue
            marked[codes[row]] = 1
            shared = np.add.reduceat(marked[flat], starts)
            marked[codes[row]] = 0
            similar = others[meets & (100 * shared >= percent * (sizes[row] + sizes[others] - shared))]
            joined, first = np.unique(groups[similar], return_index=True)
            left += [row] * len(first)
            right += similar[first].tolist()
            groups[np.isin(groups, joined)] = groups[row]
        ids = block["id"]
        return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})

    kind = dict(blocks.dtypes)["id"]
    valued = blocks.join(sets, "id").groupBy("home", "level", "down", "across")
    return valued.applyInArrow(linked, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is ``threshold`` (in whole percent) or more.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the rows that carry it.  Null, empty and wordless texts have no shingles
    and are linked with nothing, nor are rows with a null id, which are kept.
    Rows that share an id count as one document.
    """
    sketches = _sketches(docs, id_col, text_col, words)
    sketches = checkpointed(sketches.withColumn("digest", F.when(F.col("id").isNotNull(), F.col("digest"))))
    sets = checkpointed(sketches.where("digest is not null").groupBy("digest", "n_shingles").agg(F.min("id").alias("first")))
    firsts = sketches.join(sets.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi")
    firsts = checkpointed(firsts.dropDuplicates(["digest", "id"]).select("id", "n_shingles", "bands", "signature"))
    members = firsts.select("id", "n_shingles", F.explode("bands").alias("band"))

    buckets = members.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = checkpointed(members.join(buckets, "band"))
    pairs = members.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    likely = checkpointed(_likely(pairs, firsts, threshold))
    links = checkpointed(_confirmed(likely, texts, words, threshold))
    groups = checkpointed(connected_components(links))

    # in buckets of more than the leader and one other, those outside the leader's group meet all others
    group = lambda side, column: F.coalesce(F.col(side), F.col(column))
    placed = members.where("size > 2").join(groups.toDF("id", "own"), "id", "left").join(groups.toDF("leader", "home"), "leader", "left")
    placed = placed.select("band", "id", "n_shingles", group("own", "id").alias("own"), group("home", "leader").alias("home"))
    mixed = placed.join(placed.where("own <> home").select("band").distinct(), "band", "left_semi")
    mixed = checkpointed(mixed.select("home", "id", "own", "n_shingles").distinct())
    signatures = firsts.select("id", F.col("signature").alias("value"))
    open_ = checkpointed(_likely_members(_blocks(mixed, threshold), signatures, threshold))
    full = _full_sets(texts, open_.select("id").distinct(), words).distinct()
    more = _block_links(_blocks(mixed.join(open_, ["home", "id"], "left_semi"), threshold), full, threshold)
    groups = checkpointed(connected_components(checkpointed(links.union(more))))

    labels = sets.join(groups.toDF("first", "label"), "first", "left")
    labels = labels.select("digest", F.coalesce("label", "first").alias("component_id"))
    placed = sketches.select("id", "n_shingles", "digest").join(labels, "digest", "left")
    component = F.coalesce("component_id", "id")
    return placed.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, with all its columns.

    The one with the smallest id stays; of rows that share an id one stays.
    Rows with a null id all stay.
    """
    found = checkpointed(near_duplicates(docs, id_col, **options))
    repeated = found.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col)
    repeated = checkpointed(repeated)
    dropped = found.where("not kept").select(id_col).distinct()
    kept = join_small(docs, dropped, id_col, "left_anti", BROADCAST_ROWS)
    if repeated.isEmpty():
        return kept
    single = join_small(kept, repeated, id_col, "left_semi", BROADCAST_ROWS).dropDuplicates([id_col])
    return join_small(kept, repeated, id_col, "left_anti", BROADCAST_ROWS).unionByName(single)
