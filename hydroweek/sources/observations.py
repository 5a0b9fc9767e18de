"""Landed responses of the observation API: decode, triage and flatten.

Each landed row holds one request (station and half-open period), its HTTP status and
the JSON body. Bodies are decoded on the executors with ``from_json`` against a fixed, strict
schema; an undecodable body stays visible as a row that did not parse instead of
being dropped, because a failed response must stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.text import before_first
from hydroweek.operators.joins import lookup_station
from hydroweek.session import staged
from hydroweek.sources.tables import RawTables, read_table

# The element holding daily rainfall sums.
PRECIPITATION_ELEMENT = "sum(precipitation_amount P1D)"

OUTCOME_OK, OUTCOME_EMPTY, OUTCOME_FAILED = "ok", "empty", "failed"

_CORRUPT = "_corrupt_record"

# The body is decoded as a field of an object, so that text after it shows: "whole" is then
# lost. Text fields are variants, for a number or an object would decode as text.
_LANDED_SCHEMA = f"""
body struct<
  `@type` variant,
  data array<struct<
    sourceId variant, referenceTime variant,
    observations array<struct<elementId variant, value double, qualityCode int>>>>,
  error struct<reason variant, message variant>>,
whole boolean,
{_CORRUPT} string"""

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}


def _is_text(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def _is_text_or_missing(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))


def _fits_schema(landed: Column) -> Column:
    """True when the body is one object whose fields have their types and none is missing."""
    body = landed["body"]
    entry_misfits = F.exists(body["data"], lambda d: (
        d.isNull() | ~_is_text(d["sourceId"]) | ~_is_text(d["referenceTime"]) | d["observations"].isNull()
        | F.exists(d["observations"], lambda o: o.isNull() | ~_is_text(o["elementId"]))))
    return (body.isNotNull() & landed["whole"] & landed[_CORRUPT].isNull() & ~F.coalesce(entry_misfits, F.lit(False))
            & _is_text_or_missing(body["@type"]) & _is_text_or_missing(body["error"]["reason"])
            & _is_text_or_missing(body["error"]["message"]))


def _plain(body: Column) -> Column:
    """The decoded body with text instead of variants, as far as it is used."""

    def text(of: Column, name: str) -> Column:
        return of[name].cast("string").alias(name)

    data = F.transform(body["data"], lambda d: F.struct(
        text(d, "sourceId"), text(d, "referenceTime"),
        F.transform(d["observations"], lambda o: F.struct(text(o, "elementId"), o["value"].alias("value"),
                                                          o["qualityCode"].alias("qualityCode"))).alias("observations")))
    error = F.when(body["error"].isNotNull(), F.struct(text(body["error"], "reason"), text(body["error"], "message")))
    return F.struct(data.alias("data"), error.alias("error"))


def with_decoded(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the decoded body, NULL unless it parsed) and ``parsed``.

    A body parses if it is one JSON object that fits the observation schema: types must be
    exact, required fields present, unknown fields are ignored.
    """
    landed = F.from_json(F.concat(F.lit('{"body":'), F.col(body), F.lit(',"whole":true}')), _LANDED_SCHEMA, _JSON_OPTIONS)
    return (responses.withColumn("__landed", landed)
            .withColumn("parsed", F.coalesce(_fits_schema(F.col("__landed")), F.lit(False)))
            .withColumn("doc", F.when(F.col("parsed"), _plain(F.col("__landed.body"))))
            .drop("__landed"))


def outcome(status: Column | str = "status") -> Column:
    """ok, empty or failed for rows carrying ``parsed`` and ``doc``.

    A body that does not parse fails. An error body is empty when its reason is
    exactly 'Not found' or the status is 404 or 412, and fails otherwise. Without an
    error body, a status outside 200-299 fails. Anything else is ok, including a
    body without a data list.
    """
    s = F.col(status) if isinstance(status, str) else status
    err = F.col("doc")["error"]
    return (
        F.when(~F.col("parsed"), F.lit(OUTCOME_FAILED))
        .when(err.isNotNull() & ((err["reason"] == "Not found") | s.isin(404, 412)), F.lit(OUTCOME_EMPTY))
        .when(err.isNotNull(), F.lit(OUTCOME_FAILED))
        .when((s < 200) | (s > 299) | s.isNull(), F.lit(OUTCOME_FAILED))
        .otherwise(F.lit(OUTCOME_OK))
    )


def parse_observation_responses(responses: DataFrame) -> DataFrame:
    """One row per response: whether it parsed, the error reason and the number of data entries."""
    return with_decoded(responses).select(
        "request_id", "station_id", "status", "parsed",
        F.col("doc")["error"]["reason"].alias("error_reason"),
        F.when(F.col("doc")["data"].isNotNull(), F.size(F.col("doc")["data"])).cast("int").alias("n_data"),
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Label every response ok, empty or failed."""
    return with_decoded(responses).select(
        "request_id", "station_id", "period_start", "period_end", "fetched_at", "status",
        outcome().alias("outcome"))


def latest_per_request(responses: DataFrame, keys=("station_id", "period_start", "period_end")) -> DataFrame:
    """The latest response per station and period, by fetched_at, then request_id.

    The winning requests are chosen from a scan of the small columns alone, with partial
    aggregation in each task, so no body takes part in an aggregation.
    """
    latest = responses.groupBy(*keys).agg(F.max(F.struct("fetched_at", "request_id")).alias("__r"))
    return responses.join(latest.select(F.col("__r.request_id").alias("request_id")), "request_id", "left_semi")


def observation_rows(decoded: DataFrame, extra_cols=("request_id",)) -> DataFrame:
    """One row per data entry and observation of the rainfall element, for ok responses.

    The station id is the source id before ':' and the date is the reference time before 'T'.
    """
    # A filter on the outcome would be moved below the decoding and decode each body again.
    ok = F.when(outcome() == OUTCOME_OK, F.col("doc")["data"])
    entries = decoded.select(*extra_cols, F.explode_outer(ok).alias("d")).filter(F.col("d").isNotNull())
    obs = entries.select(*extra_cols, "d.sourceId", "d.referenceTime", F.explode("d.observations").alias("o"))
    return obs.filter(F.col("o.elementId") == PRECIPITATION_ELEMENT).select(
        *extra_cols,
        before_first("sourceId", ":").alias("station_id"),
        before_first("referenceTime", "T").try_cast("date").alias("reference_time"),
        F.col("o.value").alias("precipitation_mm"),
        F.col("o.qualityCode").alias("quality_code"),
    )


def flatten_observations(responses: DataFrame, registry: DataFrame, extra_cols=("request_id",)) -> DataFrame:
    """Daily rainfall rows of every ok response, with station name and area from the registry."""
    rows = observation_rows(with_decoded(responses), extra_cols)
    return lookup_station(rows, registry).select(
        *extra_cols, "station_id", "station_name", "el_area", "reference_time", "precipitation_mm", "quality_code")


def response_failures(responses: DataFrame) -> DataFrame:
    """The station-period requests whose latest response failed, with their total count."""
    keys = ("station_id", "period_start", "period_end")
    verdict = F.struct("fetched_at", "request_id", "status", outcome().alias("outcome"),
                       F.col("doc")["error"]["reason"].alias("reason"))
    latest = with_decoded(responses).select(*keys, verdict.alias("r")).groupBy(*keys).agg(F.max("r").alias("r"))
    # The list is stored, so that counting it decodes no body again.
    failed = staged(latest.filter(F.col("r.outcome") == OUTCOME_FAILED).select(*keys, "r.status", "r.reason"), "failures")
    return failed.withColumn("failed_total", F.lit(failed.count()).cast("bigint"))


def run_parse_observation_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_observation_responses(read_table(spark, data_dir, "obs_responses"))


def run_triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage_responses(read_table(spark, data_dir, "obs_responses"))


def run_flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return flatten_observations(raw.obs_responses, raw.station_registry)


def run_response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_failures(read_table(spark, data_dir, "obs_responses"))
