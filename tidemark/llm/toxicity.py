"""Severity of toxic texts by cumulative-link ordinal regression.

One weight for each hashed word gives a text a position on a line; ordered
thresholds part the line into grades.  All thresholds share the weights, so
``P(grade > k) = sigmoid(position - threshold[k])``, and the sum of these over
all thresholds is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import IS_SIGN, IS_SPACE, text_bytes, word_hashes

#: Hashed words that are told apart.
FEATURES = 1 << 18
#: Besides whole words, their first bytes count, so that inflected forms are known by their stem.
STEMS = (4, 5, 6, 7)
#: Words are parted by white space, signs and control characters.
BREAKS = IS_SPACE | IS_SIGN | (np.arange(256) < 32)


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and stems of each row, and the row offsets into them."""
    data, offsets = text_bytes(column)
    found = []
    for longest in (None, *STEMS):
        hashes, bounds = word_hashes(data, offsets, BREAKS, longest)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        found.append(np.unique(rows * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64)))
    keys = np.unique(np.concatenate(found))
    return (keys % FEATURES).astype(np.int32), np.searchsorted(keys, np.arange(len(offsets)) * FEATURES)


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """A weight for each word, and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and threshold, the probability of a higher grade."""
        return _sigmoid(_row_sums(self.weights[words], offsets)[:, None] - self.thresholds)


def grades(words: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, levels: int = 3) -> np.ndarray:
    """Severity grades from plain labels: 0 if not toxic, else 1 to ``levels``.

    Toxic texts are graded by how many of their words are markers, that is,
    occur in several labelled texts of which nearly all are toxic.
    """
    row = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    seen = np.bincount(words, minlength=FEATURES)
    bad = np.bincount(words, toxic[row], minlength=FEATURES)
    marker = (seen >= 10) & (bad >= 0.8 * seen)
    found = _row_sums(marker[words], offsets)
    return np.where(toxic > 0, np.clip(found, 1, levels), 0).astype(int)


def fit_grades(words: np.ndarray, offsets: np.ndarray, grade: np.ndarray, levels: int = 3, rounds: int = 4000,
               penalty: float = 1e-6, rate: float = 0.3) -> OrdinalModel:
    """Maximise the likelihood of the grades by gradient steps scaled for each word.

    Only words whose texts are toxic clearly more or less often than others get
    a weight, by four standard deviations; the rest would add noise.
    """
    toxic, row = grade > 0, np.repeat(np.arange(len(grade)), np.diff(offsets))
    seen, bad = np.bincount(words, minlength=FEATURES), np.bincount(words, toxic[row], minlength=FEATURES)
    share = toxic.mean()
    telling = (seen >= 5) & (np.abs(bad - seen * share) > 4 * np.sqrt(seen * share * (1 - share)))
    used = np.flatnonzero(telling)
    row, column = row[telling[words]], np.searchsorted(used, words[telling[words]])

    weights, thresholds = np.zeros(len(used)), np.linspace(1, levels, levels)
    squares, threshold_squares = np.full(len(used), 1e-8), np.full(levels, 1e-8)
    for _ in range(rounds):
        position = np.bincount(row, weights[column], len(grade))
        above = _sigmoid(position[:, None] - thresholds)
        bounds = np.column_stack([np.ones(len(grade)), above, np.zeros(len(grade))])
        upper, lower = (np.take_along_axis(bounds, grade[:, None] + k, axis=1)[:, 0] for k in (0, 1))
        # The slope of log(upper - lower) along the line is 1 - upper - lower for logistic curves.
        gradient = np.bincount(column, ((1 - upper - lower) / len(grade))[row], len(used)) - penalty * weights
        slope = above * (1 - above) / (np.maximum(upper - lower, 1e-9) * len(grade))[:, None]
        threshold_gradient = np.array([slope[grade == k, k].sum() - slope[grade == k + 1, k].sum()
                                       for k in range(levels)])
        squares += gradient ** 2
        threshold_squares += threshold_gradient ** 2
        weights += rate * gradient / np.sqrt(squares)
        thresholds = np.maximum.accumulate(thresholds + rate * threshold_gradient / np.sqrt(threshold_squares))
    by_word = np.zeros(FEATURES, np.float32)
    by_word[used] = weights
    return OrdinalModel(by_word, thresholds)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 12_000, levels: int = 3) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; others are left out).  Without toxic documents among
    them nothing counts as toxic.
    """
    chosen = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"),
                 pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words))],
                ["doc_id", "toxic", "words"])
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("toxic").cast("int"))), "doc_id")
            .select("doc_id", "toxic", "text")
            .mapInArrow(features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic int, words array<int>")
            .toArrow().sort_by("doc_id").combine_chunks())
    toxic = rows.column("toxic").to_numpy()
    if not toxic.any():
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.full(levels, 40.0))
    lists = rows.column("words").chunk(0)
    words, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    return fit_grades(words, offsets, grades(words, offsets, toxic, levels), levels)


def score(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Expected severity of every text.

    Returns ``doc_id``, ``severity`` (the expected grade, from 0), ``score``
    (the probability of any grade above 0) and ``toxic`` (1 if that is at least
    one half, else 0).  A null or empty text has no words and is judged by the
    thresholds alone.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                above = shared.value.exceeds(*word_features(rows.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(above.sum(axis=1)), pa.array(above[:, 0]),
                     pa.array((above[:, 0] >= 0.5).astype(np.int32))], ["doc_id", "severity", "score", "toxic"])
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, severity double, "
                                "score double, toxic int")
