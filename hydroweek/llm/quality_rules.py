"""Quality rules: counts of a document's words and lines, and how its wording compares with
trusted text.

Hashed word unigrams and bigrams are counted in a trusted target and in the raw corpus. A
document's verdict is the log-likelihood ratio of the two multinomials over its n-grams,
divided by their number. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.llm.batches import documents_of
from hydroweek.sources.tables import read_table

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 1 << 14


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though the body may use it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_words(docs: DataFrame) -> DataFrame:
    """Adds ``words`` (text between blanks) and their 64-bit ``hashes``."""
    words = F.filter(F.split("text", BLANK + "+"), lambda word: word != "")
    return docs.withColumn("words", words).withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The buckets of all unigrams and bigrams of a text, from the hashes of its words."""
    return let(hashes, lambda all_: F.concat(
        F.transform(all_, lambda h: F.pmod(h, F.lit(buckets)).cast("int")),
        F.transform(F.slice(all_, 2, F.greatest(F.size(all_), F.lit(1))),
                    lambda h, i: F.pmod(F.xxhash64(F.get(all_, i), h), F.lit(buckets)).cast("int"))))


def log_ratios(target: DataFrame, raw: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """The log ratio of target to raw probability of each bucket, with one added to each count.

    Both tables have a ``text``. They are counted whole, and one number per bucket is collected.
    """
    counts = []
    for texts in (target, raw):
        n = [1] * buckets
        found = with_words(texts.select("text")).select(F.explode(ngram_buckets(F.col("hashes"), buckets)).alias("b"))
        for row in found.groupBy("b").agg(F.count("*").alias("n")).collect():
            n[row.b] += row.n
        counts.append(n)
    totals = [sum(n) for n in counts]
    return [math.log(t / totals[0]) - math.log(r / totals[1]) for t, r in zip(*counts)]


def mean_log_ratio(hashes: Column, ratios: list[float]) -> Column:
    """The mean log ratio over a text's n-grams; 0 for a text without words."""
    table = F.split(F.lit(",".join(f"{ratio:.5f}" for ratio in ratios)), ",").cast("array<double>")
    return let(ngram_buckets(hashes, len(ratios)), lambda found: F.when(F.size(found) == 0, F.lit(0.0)).otherwise(
        F.aggregate(found, F.lit(0.0), lambda total, b: total + F.get(table, b)) / F.size(found)))


def repeated_words(hashes: Column, size: int = 5) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more in the text.

    Windows are told apart by 64-bit hashes. Only a text with equal ones has them sorted, to
    find the places of all of them.
    """

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        places = let(placed, lambda rows: F.array_sort(F.transform(
            F.filter(rows, lambda row, i: F.coalesce(row.h == F.get(rows, i - 1).h, F.lit(False))
                     | F.coalesce(row.h == F.get(rows, i + 1).h, F.lit(False))), lambda row: row["at"])))
        return let(places, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - p, F.lit(size)))),
            F.lit(0), lambda total, n: total + n))

    windows = let(hashes, lambda all_: F.transform(
        F.slice(all_, 1, F.greatest(F.size(all_) - size + 1, F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(all_, i + k) for k in range(1, size)))))
    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0))
               .otherwise(covered(found)))


def measure(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id``, the base counts and ``log_ratio`` of every document."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    long = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(F.col("hashes")),
    }
    return with_words(documents_of(docs)).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in long.items()),
        mean_log_ratio(F.col("hashes"), ratios).alias("log_ratio"))


def apply_rules(measured: DataFrame, threshold: float) -> DataFrame:
    """Adds ``base_failed`` (too few words, or too many repeated) and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))


def run_quality_rules(spark: SparkSession, data_dir: str, threshold: float = -0.1) -> DataFrame:
    """Counts and verdict of every document. Trusted are the documents labelled as good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    ratios = log_ratios(docs.join(good.hint("shuffle_hash"), "doc_id", "left_semi"), docs)
    measured = apply_rules(measure(docs, ratios), threshold)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "log_ratio")
