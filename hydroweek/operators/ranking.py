"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20, rank_name: str = "rank") -> DataFrame:
    """The ``k`` first rows by ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own best
    ``k`` and only those are merged, so no full sort or single-task pass over the input.
    The rank is then numbered over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 20,
                    rank_name: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group by ``order``, numbered 1..k within the group.

    A ``row_number() <= k`` filter lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)
