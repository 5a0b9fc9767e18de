"""Declarative data checks.

Each check returns the offending rows; ``run_checks`` evaluates many checks and reports
one row per check with its failure count. Checks of one model are computed together:
not-null and accepted-values checks share a single aggregate over the model, and each
unique check is one grouped count, so a model is scanned once per kind of check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen more than once, with their count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their count; NULL passes."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


@dataclass(frozen=True)
class Check:
    check_type: str
    model: str
    column: str
    values: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.check_type}_{self.model}_{self.column}"


def _failure_count(df: DataFrame, check: Check):
    col = F.col(check.column)
    if check.check_type == NOT_NULL:
        return F.count_if(col.isNull())
    if check.check_type == ACCEPTED_VALUES:
        return F.count_distinct(F.when(col.isNotNull() & ~col.isin(list(check.values)), col))
    raise ValueError(check.check_type)


def run_checks(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: check_name, check_type, model, column_name, failures, passed."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for model, model_checks in by_model.items():
        df = models[model]
        scalar = [c for c in model_checks if c.check_type != UNIQUE]
        if scalar:
            counts = df.agg(*[_failure_count(df, c).cast("bigint").alias(f"c{i}") for i, c in enumerate(scalar)])
            rows = F.array(*[
                F.struct(F.lit(c.name).alias("check_name"), F.lit(c.check_type).alias("check_type"),
                         F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                         F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(scalar)])
            parts.append(counts.select(F.inline(rows)))
        for c in model_checks:
            if c.check_type == UNIQUE:
                failing = check_unique(df, c.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                parts.append(failing.select(
                    F.lit(c.name).alias("check_name"), F.lit(c.check_type).alias("check_type"),
                    F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"), "failures"))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("passed", F.col("failures") == 0)
