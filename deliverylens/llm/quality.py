"""A quality score for documents from hashed word n-grams.

A text is a sparse vector: its single words and pairs of neighbouring words, hashed to
a fixed number of places. Logistic regression on those vectors is trained with
follow-the-regularised-leader updates, which keep weights that carry no evidence at
exactly zero. A score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
PLACES = 1 << BITS
#: Most labelled documents that a model is fitted on; more are thinned by a hash of the id.
SAMPLE = 8_000

# Runs of word characters, and runs of signs, are words of their own.
_WORDS = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^0-9A-Za-z_\x80-\xff\s]+").findall


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's words and word pairs; the values have length 1."""
    words = _WORDS(text)
    hashed = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = hashed[:-1] * np.uint32(2_654_435_761) + hashed[1:] * np.uint32(40_503)
    both = np.concatenate((hashed ^ (hashed >> np.uint32(16)), pairs ^ (pairs >> np.uint32(15)))) & np.uint32(PLACES - 1)
    if len(both) < PLACES // 8:
        places, counts = np.unique(both, return_counts=True)
    else:
        counts = np.bincount(both, minlength=PLACES)
        places = np.flatnonzero(counts)
        counts = counts[places]
    values = np.sqrt(counts)
    norm = np.sqrt(counts.sum())
    return places, values / norm if norm else values


def sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0))))


@dataclass
class Ftrl:
    """Logistic regression by FTRL-proximal updates, one example at a time."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self) -> None:
        # The last place is the intercept.
        self.z, self.n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[places], self.n[places]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(places)
        gradient = (sigmoid(float(w @ values)) - label) * values
        n = self.n[places]
        self.z[places] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[places] += gradient**2


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          sample: int = SAMPLE, epochs: int = 4) -> np.ndarray:
    """Weights fitted on the labelled rows, or on about ``sample`` of them if there are more.

    Executors hash the texts; only sparse vectors of the bounded sample reach the
    driver. Rows with a label other than 0 and 1 are ignored; a null text counts as
    empty. Without rows all weights are 0 and every score is 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label"))
    of = max(1, rows.count())
    kept = rows.where(F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1_000_000)) < min(1.0, sample / of) * 1_000_000)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text or b"") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([x[0].astype(np.int32) for x in found], pa.list_(pa.int32())),
                 pa.array([x[1].astype(np.float32) for x in found], pa.list_(pa.float32()))],
                names=["id", "label", "places", "vals"])

    kind = dict(rows.dtypes)["id"]
    examples = kept.mapInArrow(hashed, f"id {kind}, label int, places array<int>, vals array<float>").toArrow()
    order = np.random.default_rng(5)
    ids = np.array([str(x) for x in examples["id"].to_pylist()])
    by_id = np.argsort(ids, kind="stable")
    labels = examples["label"].to_pylist()
    places, values = (examples[c].combine_chunks() for c in ("places", "vals"))
    model = Ftrl()
    for _ in range(epochs if labels else 0):
        for i in order.permutation(by_id).tolist():
            model.learn(np.append(places[i].values.to_numpy(), PLACES), np.append(values[i].values.to_numpy(), 1.0), labels[i])
    return model.weights()


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is of good quality; null and empty texts get the model's base rate."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for one in batch.cast(pa.binary()).to_pylist():
                places, values = features(one or b"")
                out.append(sigmoid(float(weights[places] @ values + weights[PLACES])))
            yield pa.array(out, pa.float64())

    return scored(text)
