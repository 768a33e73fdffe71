"""Document quality by nearest-neighbour voting in a latent semantic space.

Texts become counts of byte triples, which see words as well as case, signs
and layout, and the share of words that repeat the one before.  These are
projected to a few latent dimensions found on a sample of labelled documents.
That sample's vectors travel to every task, where each document is compared
with all of them; the most similar ones vote on its label with their cosine as
weight.  Among equally similar ones, those that come first in the sample vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import text_bytes, word_hashes

#: Hashed byte triples that are told apart.
FEATURES = 4096
#: Latent dimensions, and neighbours that vote.
DIMENSIONS, VOTERS = 64, 9
#: Bytes that are counted at a time.
SPAN = 1 << 20


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Logarithms of one plus the count of each byte triple in a row, then its share of repeated words."""
    features = np.zeros((len(offsets) - 1, FEATURES + 1), np.float32)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(start, end - 2, SPAN):
            part = data[at:min(at + SPAN + 2, end)].astype(np.uint32)
            triples = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
            features[row, :FEATURES] += np.bincount(triples >> np.uint32(20), minlength=FEATURES)
    np.log1p(features, out=features)
    words, bounds = word_hashes(data, offsets)
    repeats = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[:len(words) + 1]
    features[:, FEATURES] = (repeats[bounds[1:]] - repeats[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
    return features


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            # Logarithms stay far below what half precision holds.
            features = text_features(*text_bytes(rows.column("text"))).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [rows.column("label"), pa.array([f.tobytes() for f in features], pa.binary())],
                ["label", "features"])


@dataclass
class NeighbourModel:
    """Weights of the triples, their latent directions, and the labelled vectors."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, features: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without triples is zero."""
        latent = _weighted(features, self.weights) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The share of the vote for label 1, between 0 and 1."""
        cosines = self.project(features) @ self.vectors.T
        voters = min(VOTERS, len(self.labels))
        # The least of the voters' cosines; of those who share it, the first fill the remaining places.
        limit = -np.partition(-cosines, voters - 1, axis=1)[:, voters - 1:voters]
        above, level = cosines > limit, cosines == limit
        takes = above | (level & (np.cumsum(level, axis=1) <= voters - above.sum(axis=1, keepdims=True)))
        nearest = np.nonzero(takes)[1].reshape(-1, voters)
        # A high power, so that the closest voters count most; the common share breaks a silent vote.
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 16
        prior = 1e-9
        return (votes * self.labels[nearest]).sum(axis=1) / (votes.sum(axis=1) + prior) + (
            self.labels.mean() * prior / (votes.sum(axis=1) + prior))


def _weighted(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scaled = features.astype(np.float32)
    scaled[:, :FEATURES] *= weights
    scaled[:, :FEATURES] /= np.maximum(np.linalg.norm(scaled[:, :FEATURES], axis=1, keepdims=True), 1e-9)
    return scaled


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> NeighbourModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label`` (0 or 1; others are left out).  Without any labelled document,
    every score is one half.
    """
    chosen = (labels.where("label IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
            .mapInArrow(_features, "label int, features binary").toArrow())
    if not len(rows):
        return NeighbourModel(np.zeros(FEATURES, np.float32), np.zeros((FEATURES + 1, 1), np.float32),
                              np.zeros((1, 1), np.float32), np.array([0.5]))
    # The driver holds the sample once, in half precision, and weighs a few rows at a time.
    features = text_bytes(rows.column("features").combine_chunks())[0].view(np.float16).reshape(-1, FEATURES + 1)
    blocks = [features[at:at + 250] for at in range(0, len(features), 250)]
    present = sum((block[:, :FEATURES] > 0).sum(axis=0) for block in blocks)
    weights = np.log((1 + len(features)) / (1 + present)).astype(np.float32) + 1
    # The leading directions by subspace iteration from a random start.
    directions = np.random.default_rng(3).standard_normal((FEATURES + 1, DIMENSIONS)).astype(np.float32)
    for _ in range(8):
        directions, _ = np.linalg.qr(sum(w.T @ (w @ directions) for w in (_weighted(block, weights) for block in blocks)))
    model = NeighbourModel(weights, directions, np.zeros(0), rows.column("label").to_numpy().astype(np.float64))
    model.vectors = np.concatenate([model.project(block) for block in blocks])
    return model


def score(docs: DataFrame, model: NeighbourModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, how likely label 1 is from 0 to 1, for every row.

    A null or empty text has no neighbours and gets the share of label 1 among
    the labelled documents.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                scores = shared.value.score(text_features(*text_bytes(rows.column(1))))
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores)], ["doc_id", "score"])
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def accepted(docs: DataFrame, model: NeighbourModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                scores = shared.value.score(text_features(*text_bytes(rows.column(text_column))))
                yield rows.filter(pa.array(scores >= least))
    return docs.mapInArrow(run, docs.schema)
