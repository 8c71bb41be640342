"""Score documents for quality by co-training two classifiers.

One classifier sees what a text says: its byte trigrams and repeated words.
The other sees the page around it: source, language, length and lines.  In
each round each labels the unlabelled documents it is surest of for the other,
and both are trained again.  At the end both scores are calibrated on labelled
documents that neither was trained on, and combined.

All unlabelled documents take part.  What a round needs of them are sums that
Spark forms: how many have which margin, from which follows who is sure enough,
and the gradients of both classifiers.  Only the labelled documents, of which a
bounded number is used, are read at one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.llm.buffers import text_slices, word_hashes
from dinewell.operators.joins import checkpointed

#: Labelled documents that the classifiers learn from at most, chosen by a hash of their ids.
LABELLED = 12_000
ROUNDS = 4
#: In each round a view labels one in so many of the unlabelled documents.
SURE = 20
#: Gradient steps after each exchange.
_STEPS = 2
#: Margins are counted in this many bins between -_WIDEST and _WIDEST.
_BINS, _WIDEST = 4096, 40.0
TRIGRAMS = 512
_SOURCES, _LANGUAGES = 64, 16


def content_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each trigram bin in the texts, and of words that repeat the one before."""
    texts = len(offsets) - 1
    counts = np.zeros((texts, TRIGRAMS))
    if len(data) > 2:
        wide = data.astype(np.uint32)
        bins = ((wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(23)).astype(np.int64)
        text = np.repeat(np.arange(texts), np.diff(offsets))
        whole = text[:-2] == text[2:]
        counts = np.bincount(text[:-2][whole] * TRIGRAMS + bins[whole], minlength=texts * TRIGRAMS).reshape(texts, TRIGRAMS)
    words, shares = word_hashes(data, offsets)
    repeats = np.append(False, words[1:] == words[:-1])[: len(words)]
    repeats[shares[:-1][shares[:-1] < len(words)]] = False  # a text's first word repeats none
    same = np.concatenate([[0], np.cumsum(repeats)])  # repeats among the words before each place
    repeated = (same[shares[1:]] - same[shares[:-1]]) / np.maximum(np.diff(shares), 1)
    return np.column_stack([np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)), repeated])


def page_view(data: np.ndarray, offsets: np.ndarray, sources: list, languages: list) -> np.ndarray:
    """Source and language as one-hot bins, and the logarithms of length and lines."""
    texts = len(offsets) - 1
    rows = np.zeros((texts, _SOURCES + _LANGUAGES + 3))
    for first, size, values in ((0, _SOURCES, sources), (_SOURCES, _LANGUAGES, languages)):
        rows[np.arange(texts), [first + zlib.crc32(str(value).encode()) % size for value in values]] = 1
    length = np.diff(offsets)
    lines = np.diff(np.concatenate([[0], np.cumsum(data == 10)])[offsets]) + 1
    rows[:, -3:] = np.log1p(np.column_stack([length, lines, length / lines])) / 10
    return rows


def _with_bias(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _curve(rows: np.ndarray, solution: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Second derivatives of the loss over all rows."""
    chance = _chance(rows @ solution)
    return (rows * np.maximum(chance * (1 - chance), 1e-4)[:, None]).T @ rows + np.diag(penalty)


def _penalty(size: int, ridge: float) -> np.ndarray:
    return np.append(np.full(size - 1, ridge), 1e-3)


def _logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights, bias last, of a logistic regression with labels 0 and 1."""
    rows = _with_bias(rows)
    penalty, solution = _penalty(rows.shape[1], ridge), np.zeros(rows.shape[1])
    for _ in range(25):
        slope = rows.T @ (labels - _chance(rows @ solution)) - penalty * solution
        step = np.linalg.solve(_curve(rows, solution, penalty), slope)
        solution = solution + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-4:
            break
    return solution


class Model(NamedTuple):
    """Weights of both views, and those of their margins in the combined score."""

    content: np.ndarray
    page: np.ndarray
    combined: np.ndarray

    def margins(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return np.column_stack([content @ self.content[:-1] + self.content[-1], page @ self.page[:-1] + self.page[-1]])


def constant_model(labels: np.ndarray) -> Model:
    """A model that gives every document the share of good ones among the labels, one half if there are none."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    return Model(np.zeros(TRIGRAMS + 2), np.zeros(_SOURCES + _LANGUAGES + 4), np.array([0, 0, np.log(share / (1 - share))]))


class Rule(NamedTuple):
    """What one view labels in a round: bad below the margin ``low``, good from ``high`` on."""

    weights: np.ndarray
    low: float
    high: float


def labels_given(rows: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """The label that a view has given each row by the first of its rules that was sure, or -1."""
    labels = np.full(len(rows), -1)
    for rule in rules:
        margins, open_rows = _with_bias(rows) @ rule.weights, labels < 0
        labels[open_rows & (margins < rule.low)] = 0
        labels[open_rows & (margins >= rule.high)] = 1
    return labels


def _views(docs: DataFrame) -> DataFrame:
    """Both views of each document (text, source, lang, label), content in bytes and page in 16-bit numbers."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                content = np.round(content_view(data, offsets) * 255).astype(np.uint8)
                page = page_view(data, offsets, part.column("source").to_pylist(), part.column("lang").to_pylist()).astype(np.float16)
                rows = {name: pa.array([row.tobytes() for row in view], pa.binary()) for name, view in (("content", content), ("page", page))}
                yield pa.RecordBatch.from_pydict({"label": part.column("label")} | rows)

    return docs.select("label", "text", "source", "lang").mapInArrow(seen, "label int, content binary, page binary")


def _read_views(content: list[bytes], page: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(content), np.uint8).reshape(len(content), TRIGRAMS + 1) / np.float32(255),
        np.frombuffer(b"".join(page), np.float16).reshape(len(page), _SOURCES + _LANGUAGES + 3).astype(np.float32),
    )


def _sums(unlabelled: DataFrame, measure: Callable[[tuple[np.ndarray, np.ndarray]], list[np.ndarray]]) -> list[np.ndarray]:
    """The sums over all rows of the two arrays, one for each view, that ``measure`` makes of some rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_read_views(batch.column("content").to_pylist(), batch.column("page").to_pylist()))
                total = part if total is None else [a + b for a, b in zip(total, part, strict=True)]
        for view, values in enumerate(total or []):
            at = np.flatnonzero(values)
            yield pa.RecordBatch.from_pydict({"view": np.full(len(at), view), "place": at, "value": values[at].astype(np.float64)})

    parts = unlabelled.select("content", "page").mapInArrow(summed, "view bigint, place bigint, value double")
    sums = [np.zeros(_BINS) for _ in range(2)]
    for row in parts.groupBy("view", "place").agg(F.sum("value").alias("value")).collect():  # at most one row for each bin
        sums[row.view][row.place] = row.value
    return sums


def _sure(weights: np.ndarray, counts: np.ndarray, share: float, amount: float) -> Rule:
    """The rule by which a view labels up to ``amount`` documents, ``share`` of them good, given the counts of its margins.

    Documents with the same margin are labelled together or not at all.
    """
    edges = np.linspace(-_WIDEST, _WIDEST, _BINS + 1)
    low = edges[np.searchsorted(np.cumsum(counts), amount * (1 - share), side="right")]
    high = edges[_BINS - np.searchsorted(np.cumsum(counts[::-1]), amount * share, side="right")]
    return Rule(weights, low, high) if low <= high else Rule(weights, -np.inf, np.inf)


def co_train(unlabelled: DataFrame, views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Train on labelled rows of both views and on all rows of a stored table without labels.

    A fifth of the labelled rows is kept for calibration.  Each round, each
    view labels the twentieth of the unlabelled rows that it is surest of, in
    the proportion of the known labels.  Rows labelled so weigh as much as the
    known ones together, however many there are.  If only one label is known,
    or none, all scores follow its share.
    """
    if len(set(labels.tolist())) < 2:
        return constant_model(labels)
    kept = np.arange(len(labels)) % 5 == 0
    taught = [_with_bias(view[~kept]) for view in views]
    truth, rules = labels[~kept], ([], [])
    models = [_logistic(view[~kept], truth) for view in views]
    penalties = [_penalty(rows.shape[1], 1.0) for rows in taught]
    curves = [_curve(rows, model, penalty) for rows, model, penalty in zip(taught, models, penalties, strict=True)]
    amount = unlabelled.count() / SURE

    def margins(rows: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        counts = []
        for view, model, told in zip(rows, models, rules, strict=True):
            free = view[labels_given(view, told) < 0]
            place = (_with_bias(free) @ model + _WIDEST) * (_BINS / 2 / _WIDEST)
            counts.append(np.bincount(np.clip(place, 0, _BINS - 1).astype(np.int64), minlength=_BINS))
        return counts

    def slopes(rows: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Gradients over the rows that the other view has labelled, and how many they are."""
        out = []
        for view, model, other in ((0, models[0], 1), (1, models[1], 0)):
            told = labels_given(rows[other], rules[other])
            chosen = _with_bias(rows[view][told >= 0])
            out.append(np.append(chosen.T @ (told[told >= 0] - _chance(chosen @ model)), len(chosen)))
        return out

    for _ in range(rounds if amount else 0):
        for view, counts in enumerate(_sums(unlabelled, margins)):
            rules[view].append(_sure(models[view], counts, truth.mean(), amount))
        for _ in range(_STEPS):
            found = _sums(unlabelled, slopes)
            for view, rows in enumerate(taught):
                size = rows.shape[1]
                slope, told = found[view][:size], found[view][size]
                own = rows.T @ (truth - _chance(rows @ models[view]))
                total = own + slope * len(rows) / max(told, 1) - penalties[view] * models[view]
                models[view] = models[view] + np.clip(np.linalg.solve(2 * curves[view], total), -5, 5)
    model = Model(models[0], models[1], np.zeros(3))
    return model._replace(combined=_logistic(model.margins(*(view[kept] for view in views)), labels[kept], 0.1))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> Model:
    """Learn from a bounded sample of the labelled documents and from all others (text, source, lang)."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = checkpointed(known.orderBy(F.xxhash64("id"), "id", "label").limit(LABELLED))
    rows = docs.select(F.col(id_col).alias("id"), "text", "source", "lang").join(F.broadcast(chosen), "id", "left")
    views = checkpointed(_views(rows.withColumn("label", F.coalesce("label", F.lit(-1)))))
    found = views.where("label >= 0").orderBy(F.xxhash64("content", "page"), "label").toPandas()
    return co_train(views.where("label < 0"), _read_views(found["content"], found["page"]), found["label"].to_numpy(np.int64))


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs`` (text, source, lang): id, the margin of each view and ``score``.

    ``score`` is the chance that the document is of good quality.  Null texts
    are empty; null sources and languages are values of their own.  Repeated
    rows keep their rows; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                page = page_view(data, offsets, part.column("source").to_pylist(), part.column("lang").to_pylist())
                margins = sent.value.margins(content_view(data, offsets), page)
                total = margins @ sent.value.combined[:2] + sent.value.combined[2]
                chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column("id"), "content_margin": margins[:, 0], "page_margin": margins[:, 1], "score": chance}
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), "text", "source", "lang")
    return rows.mapInArrow(scored, f"id {id_type}, content_margin double, page_margin double, score double").withColumnRenamed("id", id_col)
