"""Reservoir feeds and the area reference document.

The reservoir API sends camel-case field names and nests the area lists of its
reference document. These readers rename fields to the snake-case names the models
read and turn a nested list into a child table, as a schema-inferring loader would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.text import snake_case
from hydroweek.sources.tables import read_table

AREA_LISTS = ("land", "elspot", "vassdrag")

# Columns of the merged reservoir table, in order.
RESERVOIR_COLUMNS = (
    "dato_id", "omr_type", "omrnr", "iso_aar", "iso_uke", "fyllingsgrad",
    "kapasitet_t_wh", "fylling_t_wh", "fyllingsgrad_forrige_uke", "endring_fyllingsgrad",
)
RESERVOIR_KEY = ("dato_id", "omr_type", "omrnr")
BAND_KEY = ("omr_type", "omrnr", "iso_uke")

# Fields of the landed documents, as the API names them.
_AREA_LIST = "array<struct<navn: string, navn_langt: string, beskrivelse: string, omr_type: string, omrnr: bigint>>"
FEED_SCHEMAS = {
    "reservoir_feed": """dato_Id string, omrType string, omrnr bigint, iso_aar bigint, iso_uke bigint,
        fyllingsgrad double, kapasitet_TWh double, fylling_TWh double, fyllingsgrad_forrige_uke double,
        endring_fyllingsgrad double, neste_Publiseringsdato string, fetched_at timestamp""",
    "reservoir_latest_week": """dato_id string, omr_type string, omrnr bigint, iso_aar bigint, iso_uke bigint,
        fyllingsgrad double, kapasitet_t_wh double, fylling_t_wh double, fyllingsgrad_forrige_uke double,
        endring_fyllingsgrad double""",
    "reservoir_bands": """omr_type string, omrnr bigint, iso_uke bigint, min_fyllingsgrad double,
        max_fyllingsgrad double, median_fyllings_grad double""",
    "power_areas": f"land {_AREA_LIST}, elspot {_AREA_LIST}, vassdrag {_AREA_LIST}, fetched_at timestamp",
}


class ColumnCollisionError(ValueError):
    """Two fields would get the same snake-case name."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every top-level field to snake case; fail when two names collide."""
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ColumnCollisionError(f"fields {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return df.toDF(*names)


def read_landed_feed(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """The objects of a feed's landed JSON documents, a list of them or a single one per file.

    The schema is fixed: absent fields are NULL and unknown ones are ignored. The fetch time
    is the name of a document's folder, ``<feed>/fetched_at=<time>``, for feeds that have one.
    """
    return (spark.read.schema(FEED_SCHEMAS[feed]).option("multiLine", True).option("mode", "PERMISSIVE")
            .json(f"{landing.rstrip('/')}/{feed}"))


def latest_document(doc: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """Rows holding the latest ``time_col`` of the whole table (a scalar subquery)."""
    newest = doc.agg(F.max(time_col)).scalar()
    return doc.filter(F.col(time_col) == newest)


def unnest_child(doc: DataFrame, field: str, index_col: str = "list_index") -> DataFrame:
    """One row per non-NULL element of the array column ``field``, with its 0-based place."""
    item = f"__{field}_item"
    return (
        doc.select(F.posexplode(field).alias(index_col, item))
        .filter(F.col(item).isNotNull())
        .select(f"{item}.*", F.col(index_col).cast("int").alias(index_col))
    )


def unnest_area_document(power_areas: DataFrame, field: str = "elspot") -> DataFrame:
    """The areas listed under ``field`` (land, elspot or vassdrag) of the newest document."""
    if field not in AREA_LISTS:
        raise ValueError(f"field must be one of {AREA_LISTS}, got {field!r}")
    return unnest_child(latest_document(power_areas), field)


def run_unnest_area_document(spark: SparkSession, data_dir: str, field: str = "elspot") -> DataFrame:
    return unnest_area_document(read_table(spark, data_dir, "power_areas"), field)


def run_normalize_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_columns(read_table(spark, data_dir, "reservoir_feed"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
UNNEST_AREA_DOCUMENT_SQL = """
SELECT e.navn, e.navn_langt, e.beskrivelse, e.omr_type, e.omrnr, CAST(i - 1 AS INTEGER) AS list_index
FROM (SELECT unnest(elspot) AS e, unnest(range(1, len(elspot) + 1)) AS i
      FROM power_areas WHERE fetched_at = (SELECT max(fetched_at) FROM power_areas)) t
WHERE e IS NOT NULL"""

NORMALIZE_FEED_COLUMNS_SQL = """
SELECT dato_Id AS dato_id, omrType AS omr_type, omrnr, iso_aar, iso_uke, fyllingsgrad,
       kapasitet_TWh AS kapasitet_t_wh, fylling_TWh AS fylling_t_wh, fyllingsgrad_forrige_uke,
       endring_fyllingsgrad, neste_Publiseringsdato AS neste_publiseringsdato, fetched_at
FROM reservoir_feed"""
