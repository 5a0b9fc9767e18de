"""Language identification in two steps: the language family, then the language within it.

Both steps are votes of linear support vector machines, one for each pair of families and
one for each pair of languages of a family. They read a text's hashed byte trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroweek.llm.batches import documents_of, schema_of, text_slices
from hydroweek.llm.folds import held_out
from hydroweek.sources.tables import read_table

# Families of language codes. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu se",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 4096
SAMPLE = 500
TOTAL = 4096
PAIRS_PER_TASK = 8
PARTS = 64
UNKNOWN = "und"
# ASCII characters other than letters separate words.
LETTERS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def trigram_weights(text: str) -> np.ndarray:
    """Square roots of the shares of a text's hashed byte trigrams, in lower case: length 1."""
    words = b" ".join(text.lower().encode().translate(LETTERS).split())
    codes = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.int64)
    if len(codes) < 3:
        return np.zeros(BUCKETS, np.float32)
    hashed = (codes[:-2] * 65599 + codes[1:-1] * 257 + codes[2:]) * 40503 >> 5
    return np.sqrt(np.bincount(hashed % BUCKETS, minlength=BUCKETS) / len(hashed)).astype(np.float32)


def linear_svm(rows: np.ndarray, first: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights, the last for a constant, that are positive for ``first`` rows: squared hinge loss
    with both classes weighing the same, by accelerated gradient descent.

    The weights are a sum of the rows, so the steps change only how much each row counts in it.
    """
    rows = np.c_[rows, np.ones(len(rows), np.float32)]
    sign = np.where(first, 1, -1).astype(np.float32)
    share = np.where(first, 0.5 / first.sum(), 0.5 / (~first).sum()).astype(np.float32)
    products = rows @ rows.T
    counts = ahead = np.zeros(len(rows), np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (products @ ahead))
        new = ahead - 0.25 * (penalty * ahead - 2 * share * sign * short)
        ahead = new + step / (step + 3) * (new - counts)
        counts = new
    return counts @ rows


class Vote:
    """Chooses among classes by machines for all their pairs, whose ``weights`` are to be set."""

    def __init__(self, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()) - {None})
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((BUCKETS + 1, 0), np.float32)

    def choose(self, row: np.ndarray) -> tuple[str, float]:
        """The class with most votes, and its mean share of the votes against others."""
        if not self.pairs:
            return self.classes[0], 1.0
        shares = 1 / (1 + np.exp(-4 * (row @ self.weights[:-1] + self.weights[-1]).astype(np.float64)))
        votes = np.zeros(len(self.classes))
        for (a, b), share in zip(self.pairs, shares):
            votes[a] += share
            votes[b] += 1 - share
        best = int(votes.argmax())
        return self.classes[best], float(votes[best] / (len(self.classes) - 1))


class LanguageModel:
    """Machines for families and for the languages of each family."""

    def __init__(self, spark: SparkSession, rows: np.ndarray, languages: list[str]):
        known = np.array(languages, object)
        families = np.array([FAMILY_OF.get(code, code) for code in languages], object)
        labels = [families, *(np.where(families == f, known, None) for f in sorted(set(families.tolist())))]
        votes = [Vote(of) for of in labels]
        train_pairs(spark, rows, labels, votes)
        self.family = votes[0] if languages else None
        self.within = dict(zip(votes[0].classes, votes[1:]))

    def predict(self, text: str) -> tuple[str, float]:
        if self.family is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        row = trigram_weights(text)
        family, sure = self.family.choose(row)
        language, surer = self.within[family].choose(row)
        return language, sure * surer


def train_pairs(spark: SparkSession, rows: np.ndarray, labels: list[np.ndarray], votes: list[Vote]) -> None:
    """Trains the machines of all votes in Spark tasks, a few pairs of classes in each."""
    pairs = [(labels[i], vote.classes[a], vote.classes[b]) for i, vote in enumerate(votes) for a, b in vote.pairs]
    if not pairs:
        return
    sent = spark.sparkContext.broadcast((rows, pairs))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, pairs = sent.value
        for batch in batches:
            for number in batch.column("id").to_pylist():
                of, first, second = pairs[number]
                chosen = (of == first) | (of == second)
                weights = linear_svm(rows[chosen], of[chosen] == first)
                yield pa.RecordBatch.from_pydict({"id": [number], "weights": [weights.astype(np.float32).tobytes()]})

    tasks = spark.range(0, len(pairs), 1, -(-len(pairs) // PAIRS_PER_TASK))
    trained = {row.id: row.weights for row in tasks.mapInArrow(train, "id long, weights binary").collect()}
    machines = iter(np.frombuffer(trained[number], np.float32) for number in range(len(pairs)))
    for vote in votes:
        if vote.pairs:
            vote.weights = np.stack([next(machines) for _ in vote.pairs], axis=1)


def sample_texts(docs: DataFrame, sample: int = SAMPLE, total: int = TOTAL) -> tuple[np.ndarray, list[str]]:
    """Trigram weights and languages of up to ``sample`` different texts of each value of ``lang``.

    Languages get equal parts of ``total`` texts where it wouldn't suffice for all, and one at
    least. The sample is drawn by a hash of the text, so it doesn't depend on order or copies.
    Rows without a language or text are left out.
    """
    rows = docs.filter("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("drawn"))
    drawn = rows.select("lang", "drawn", F.pmod("drawn", F.lit(PARTS)).alias("part")).distinct()
    # Ranking within parts first leaves a bounded number of rows of even the most frequent language.
    for keys in (["lang", "part"], ["lang"]):
        order = F.row_number().over(Window.partitionBy(*keys).orderBy("drawn"))
        drawn = drawn.withColumn("rank", order).filter(F.col("rank") <= sample)
    found = drawn.select("lang", "drawn", "rank").collect()
    share = max(1, total // max(1, len({row.lang for row in found})))
    keys = sorted({row.drawn for row in found if row.rank <= share})

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [trigram_weights(text.as_py()).tobytes() for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("drawn"), pa.array(found)],
                                             ["lang", "drawn", "weights"])

    chosen = (rows.filter(F.col("drawn").isin(keys)).mapInArrow(weigh, "lang string, drawn long, weights binary")
              .groupBy("lang", "drawn").agg(F.min("weights").alias("weights")).orderBy("lang", "drawn").collect())
    weights = np.frombuffer(b"".join(row.weights for row in chosen), np.float32).reshape(-1, BUCKETS)
    return weights, [row.lang for row in chosen]


def learn_languages(docs: DataFrame, sample: int = SAMPLE, total: int = TOTAL) -> LanguageModel:
    """Learns from up to ``sample`` texts of each value of ``lang``, and about ``total`` in all.

    So Spark's driver holds at most 64 MB of samples, however many languages there are.
    """
    return LanguageModel(docs.sparkSession, *sample_texts(docs, sample, total))


def predict_languages(docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns to ``carry``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A text that is null or has no letter is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    docs = documents_of(docs, carry)
    kept = ["doc_id", *carry]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [sent.value.predict(text.as_py()) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, kept), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*kept, "lang_pred", "score"])

    return docs.mapInArrow(predict, f"{schema_of(docs, kept)}, lang_pred string, score double")


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    return (predict_languages(docs, learn_languages(docs.filter(~held_out())))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
