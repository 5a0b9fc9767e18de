"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution over transformed statistics of a text (shares of kinds
of characters, word and line lengths, repetition). Class covariances are shrunk towards
the pooled one and towards its diagonal, so that statistics that barely vary within a class
do no harm. A score is the logistic function of the difference of log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import documents_of, schema_of, stored, text_slices
from hydroweek.llm.folds import held_out
from hydroweek.sources.tables import read_table

# Kinds of bytes whose shares of a text are statistics.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "exclamation": b"!",
    "table": b"|\t",
    "symbol": b"#$%&*+=<>@^_~\\/{}[]",
    "line": b"\n",
    "space": b" ",
}
OF_KIND = np.array([[b in members for members in KINDS.values()] for b in range(256)], np.float64)
STATISTICS = [*KINDS, "beyond ASCII", "word length", "words", "different words", "different lines"]


def statistics(text: str) -> list[float]:
    """The transformed statistics of a text: logarithms of smoothed shares and sizes."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    shares = np.r_[counts @ OF_KIND, counts[128:].sum()]
    return [*np.log((shares + 1) / (len(data) + 100)),
            np.log((len(data) + 5) / (len(words) + 1)), np.log(len(words) + 10),
            np.log((len(set(words)) + 1) / (len(words) + 1)), np.log((len(set(lines)) + 1) / (len(lines) + 1))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [statistics(text.as_py()) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    docs = documents_of(docs)
    return docs.mapInArrow(compute, f"{schema_of(docs, ['doc_id'])}, statistics array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log terms of the classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    terms: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        if len(self.means) < 2:
            return np.full(len(rows), 0.5)
        zero, one = (term - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(1)
                     for mean, factor, term in zip(self.means, self.factors, self.terms))
        return 1 / (1 + np.exp(np.clip(zero - one, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = 0.2, to_diagonal: float = 0.1) -> Discriminant:
    """Fits the discriminant to ``statistics`` and ``quality`` (0 or 1) of all given rows.

    Tasks add up the moments of their rows, so only sums reach the driver. With fewer than
    two rows in a class nothing can be learned, and every score is 0.5.
    """
    size = len(STATISTICS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            label = batch.column("quality").to_numpy(zero_copy_only=False)
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, size)
            rows = np.c_[np.ones(len(rows)), rows]
            for k in (0, 1):
                sums[k] += rows[label == k].T @ rows[label == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "part"])

    total = np.zeros((2, size + 1, size + 1))
    moments = (labelled.filter("quality in (0, 1)").select(F.col("quality").cast("int").alias("quality"), "statistics")
               .mapInArrow(add_up, "place long, part double").groupBy("place").agg(F.sum("part").alias("total")))
    for row in moments.collect():
        total.flat[row.place] = row.total
    counts = total[:, 0, 0]
    if counts.min() < 2:
        return Discriminant([], [], [])
    means = [total[k, 0, 1:] / counts[k] for k in (0, 1)]
    spreads = [total[k, 1:, 1:] / counts[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = (spreads[0] * counts[0] + spreads[1] * counts[1]) / counts.sum()
    pooled = (1 - to_diagonal) * pooled + to_diagonal * np.diag(np.diag(pooled)) + 1e-4 * np.eye(size)
    lower = [np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled) for spread in spreads]
    return Discriminant(means, [np.linalg.inv(factor) for factor in lower],
                        [float(np.log(n) - np.log(np.diag(factor)).sum()) for n, factor in zip(counts, lower)])


def score_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``document_statistics``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))],
                                             ["doc_id", "score"])

    return measured.mapInArrow(score, f"{schema_of(measured, ['doc_id'])}, score double")


def run_quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document, learned from labelled documents that aren't held out."""
    measured = stored(document_statistics(read_table(spark, data_dir, "documents")), "statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit(measured.filter(~held_out()).join(labels, "doc_id"))
    return score_quality(measured, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
