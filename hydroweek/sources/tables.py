"""Access to the raw tables of one data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file
or a folder of files). Readers are lazy: nothing is scanned until an action runs, and
Catalyst pushes filters and column pruning down to the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "precipitation_daily",
    "obs_responses",
    "station_registry",
    "weather_stations",
    "reservoir_stats",
    "reservoir_feed",
    "reservoir_latest_week",
    "reservoir_bands",
    "power_areas",
    "run_spans",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A pattern that matches the table alone: a file stream takes a single file only by a pattern."""
    return f"{root.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """The raw tables of one data folder, each read on first use."""

    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.paths = dict(paths or {})

    def read(self, name: str) -> DataFrame:
        """Scan a table; ``paths`` maps table names to other locations (e.g. loaded tables)."""
        if name in self.paths:
            return self.spark.read.parquet(self.paths[name])
        return read_table(self.spark, self.root, name)

    @cached_property
    def precipitation_daily(self) -> DataFrame:
        return self.read("precipitation_daily")

    @cached_property
    def obs_responses(self) -> DataFrame:
        return self.read("obs_responses")

    @cached_property
    def station_registry(self) -> DataFrame:
        return self.read("station_registry")

    @cached_property
    def weather_stations(self) -> DataFrame:
        return self.read("weather_stations")

    @cached_property
    def reservoir_stats(self) -> DataFrame:
        return self.read("reservoir_stats")

    @cached_property
    def reservoir_feed(self) -> DataFrame:
        return self.read("reservoir_feed")

    @cached_property
    def reservoir_latest_week(self) -> DataFrame:
        return self.read("reservoir_latest_week")

    @cached_property
    def reservoir_bands(self) -> DataFrame:
        return self.read("reservoir_bands")

    @cached_property
    def power_areas(self) -> DataFrame:
        return self.read("power_areas")

    @cached_property
    def run_spans(self) -> DataFrame:
        return self.read("run_spans")
