"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(frames: Sequence[tuple[str, DataFrame]], tag_col: str, columns: Sequence[str]) -> DataFrame:
    """UNION ALL of unlike row sets, each tagged with a literal; missing columns become typed NULLs.

    ``columns`` fixes the output order. Nothing is deduplicated.
    """
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return union.select(*columns)


def combine_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name without removing duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
