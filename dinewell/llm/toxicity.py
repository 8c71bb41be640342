"""Score texts for toxicity with a string-kernel support vector machine.

Two words are alike by the letters they share in order: the kernel counts
common subsequences of three letters, also with other characters between them,
which weigh less the further they spread.  So an insult is still recognised
with letters inserted, marks or spaces between them or a new ending.  A text's kernel
with a landmark word is the mean over its words.

The landmarks are words of the labelled texts.  The Nystroem map turns a
text's kernels with them into features, on which a linear support vector
machine is trained; its margins are turned into probabilities on the same
texts.  Only the landmarks and their weights are sent to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinewell.llm.buffers import rows_kept, text_slices
from dinewell.operators.joins import checkpointed

#: Labelled texts that the model learns from at most, chosen by a hash of their ids.
TRAINING_TEXTS = 20_000
#: Texts of this score or more are rejected.
REJECTED = 0.7
LANDMARKS = 96
#: Bytes of a word that are compared at once; a longer word counts as several.
WORD_BYTES = 24
_GAP = 0.6
#: Places of a subsequence's second and third letter behind its first, and its weight.
_SHAPES = [(1, 2, 1.0), (1, 3, _GAP), (2, 3, _GAP), (1, 4, _GAP**2), (2, 4, _GAP**2), (3, 4, _GAP**2)]
_POWER = 4
_DENSITY = 300.0

_LETTERS = np.zeros(256, dtype=np.int32)
_LETTERS[97:123] = np.arange(1, 27)
_LETTERS[65:91] = np.arange(1, 27)
_LETTERS[128:] = 27 + np.arange(128) % 5
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each word, one row each and zero where there is none, and the offsets of each text's words.

    Marks between letters are left out, and letters that stand alone one after
    another make one word, so ``s..p..a..m`` and ``s p a m`` read as ``spam``.
    """
    at = np.flatnonzero(_LETTERS[data])
    if not len(at):
        return np.zeros((0, WORD_BYTES), np.int32), np.zeros(len(offsets), np.int64)
    text = np.searchsorted(offsets, at, side="right") - 1
    blanks = np.cumsum(_SPACE[data])[at]
    opens = np.append(True, (np.diff(blanks) > 0) | (np.diff(text) > 0))
    starts = np.flatnonzero(opens)
    alone = np.diff(starts, append=len(at)) == 1
    follows = np.append(False, alone[1:] & alone[:-1] & (text[starts[1:]] == text[starts[:-1]]))
    starts = starts[~follows]
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    starts = np.flatnonzero(place % WORD_BYTES == 0)
    letters = np.zeros((len(starts), WORD_BYTES), dtype=np.int32)
    letters[np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at))), place % WORD_BYTES] = _LETTERS[data[at]]
    return letters, np.searchsorted(text[starts], np.arange(len(offsets)))


def _subsequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Rows, numbers and weight of the three-letter subsequences, one shape and place at a time."""
    for second, third, weight in _SHAPES:
        for first in range(WORD_BYTES - third):
            a, b, c = letters[:, first], letters[:, first + second], letters[:, first + third]
            rows = np.flatnonzero((a > 0) & (b > 0) & (c > 0))
            if len(rows):
                yield rows, (a[rows] << 10) | (b[rows] << 5) | c[rows], weight


class Landmarks:
    """Landmark words, ready to be compared with many others."""

    def __init__(self, words: list[str]):
        self.words = words
        self.weights = np.zeros((1 << 15, len(words)), dtype=np.float32)
        for column, word in enumerate(words):
            letters, _ = _words(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word.encode())]))
            for _, numbers, weight in _subsequences(letters):
                np.add.at(self.weights[:, column], numbers, weight)
        self.weights /= np.maximum(np.sqrt((self.weights**2).sum(axis=0)), 1e-9)
        self.held = self.weights.any(axis=1)

    def alike(self, letters: np.ndarray) -> np.ndarray:
        """Kernels of words with the landmarks, from 0 to 1."""
        shared, norm = np.zeros((len(letters), self.weights.shape[1]), np.float32), np.zeros(len(letters), np.float32)
        for rows, numbers, weight in _subsequences(letters):
            norm[rows] += np.float32(weight**2)
            held = np.flatnonzero(self.held[numbers])
            shared[rows[held]] += np.float32(weight) * self.weights[numbers[held]]
        return np.minimum(shared / np.maximum(np.sqrt(norm), 1e-9)[:, None], 1.0) ** _POWER

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean kernels of each text's words with the landmarks, on a scale that flattens high densities."""
        letters, shares = _words(data, offsets)
        different, which = np.unique(letters.view(np.dtype((np.void, letters.itemsize * WORD_BYTES))).ravel(), return_inverse=True)
        kernels = self.alike(different.view(np.int32).reshape(-1, WORD_BYTES))
        means = np.zeros((len(offsets) - 1, len(self.words)))
        for text in np.flatnonzero(np.diff(shares)).tolist():
            means[text] = kernels[which[shares[text] : shares[text + 1]]].mean(axis=0)
        return np.log1p(_DENSITY * means)


class Model(NamedTuple):
    """What scoring needs: landmark words, a weight for each, and the margin's scale."""

    words: list[str]
    weights: np.ndarray
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def _support_vector_machine(features: np.ndarray, labels: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights, bias last, that minimise the squared hinge loss; labels are -1 and 1."""
    rows = np.column_stack([features, np.ones(len(features))])
    weight = np.where(labels > 0, len(labels) / (2 * max(1, (labels > 0).sum())), len(labels) / (2 * max(1, (labels < 0).sum())))
    ridge = np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    solution = np.zeros(rows.shape[1])
    for _ in range(50):
        inside = labels * (rows @ solution) < 1
        part = rows[inside] * (cost * weight[inside])[:, None]
        target = np.linalg.solve(ridge + part.T @ rows[inside], part.T @ labels[inside])
        if np.allclose(target, solution, atol=1e-6):
            break
        solution = (solution + target) / 2
    return solution


def _calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make probabilities of margins, by logistic regression with smoothed labels."""
    positive = labels > 0
    wanted = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    rows, solution = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-3 * np.eye(2)
        solution = solution + np.clip(np.linalg.solve(curve, rows.T @ (wanted - chance) - 1e-3 * solution), -2, 2)
    return float(solution[0]), float(solution[1])


def fit(words: list[str], features: np.ndarray, labels: np.ndarray) -> Model:
    """Train on texts' kernels with the landmarks; ``labels`` are 0 and 1.

    Without texts of both kinds every text gets the share of the label seen,
    one half if there is none.
    """
    if len(set(labels.tolist())) < 2 or not words:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(words, np.zeros(len(words)), float(np.log(share / (1 - share))))
    signs = np.where(labels > 0, 1.0, -1.0)
    landmarks = Landmarks(words)
    letters = np.vstack([_words(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w.encode())]))[0][:1] for w in words])
    values, vectors = np.linalg.eigh((landmarks.alike(letters) + landmarks.alike(letters).T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    mapped = features @ root
    folds, margins = np.arange(len(labels)) % 5, np.zeros(len(labels))
    for fold in range(5):
        solution = _support_vector_machine(mapped[folds != fold], signs[folds != fold])
        margins[folds == fold] = mapped[folds == fold] @ solution[:-1] + solution[-1]
    scale, shift = _calibrated(margins, signs)
    solution = _support_vector_machine(mapped, signs)
    return Model(words, scale * (root @ solution[:-1]), scale * float(solution[-1]) + shift)


def _features(texts: DataFrame, words: list[str]) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(words)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                rows = landmarks.features(data, offsets)
                yield pa.RecordBatch.from_pydict({"label": batch.column("label").slice(first, len(rows)), "features": pa.array(list(rows), pa.list_(pa.float64()))})

    return texts.select("label", "text").mapInArrow(found, "label int, features array<double>")


def train(texts: DataFrame, landmarks: int = LANDMARKS) -> Model:
    """Learn from a bounded table of labelled texts (``text``, ``label`` 0 or 1).

    Landmarks are the words whose share of toxic texts exceeds that of the
    others most, by the square root of the shares, ties in order of the word.
    """
    texts = checkpointed(texts.where("label IN (0, 1)").select(F.col("label").cast("int"), F.coalesce("text", F.lit("")).alias("text")))
    toxic, clean = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    counts = texts.select("label", word.alias("word")).where(F.length("word").between(3, WORD_BYTES // 2)).groupBy("word")
    counts = counts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    gain = F.sqrt(F.col("toxic") / max(1, toxic or 0)) - F.sqrt((F.col("clean") + 0.5) / max(1, clean or 0))
    words = [row.word for row in counts.where("toxic > 1").orderBy(gain.desc(), "word").limit(landmarks).collect()]
    found = _features(texts, words).toPandas()
    features = np.array(found["features"].tolist(), dtype=np.float64).reshape(len(found), len(words))
    return fit(words, features, found["label"].to_numpy())


def training_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, limit: int = TRAINING_TEXTS) -> DataFrame:
    """Up to ``limit`` labelled documents with text and label, the same ones each time."""
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = checkpointed(chosen.orderBy(F.xxhash64("id"), "id", "label").limit(limit))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``score``, the chance that the text is toxic.

    Null, empty and wordless texts get the score of a text without any trait.
    Repeated rows keep their rows; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(sent.value.words)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                chances = sent.value.probabilities(landmarks.features(data, offsets))
                yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(first, len(chances)), "score": chances})

    id_type = docs.schema[id_col].dataType.simpleString()
    scores = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scored, f"id {id_type}, score double")
    return scores.withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts score below :data:`REJECTED` or resemble no landmark at all."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def accepted() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        landmarks = Landmarks(sent.value.words)

        def test(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            features = landmarks.features(data, offsets)
            return (sent.value.probabilities(features) < REJECTED) | ~features.any(axis=1)

        return test

    return rows_kept(docs, text_col, accepted)
