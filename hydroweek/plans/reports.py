"""Report extracts and the parameterised report queries.

The four extracts are sorted snapshots of the marts that report pages query. A report
query is a function of a mart and typed arguments that returns a DataFrame:

* ``area`` is an area name compared exactly. ``None`` picks the name of the area with
  the lowest code, resolved inside the plan as a scalar subquery.
* ``from_year`` and ``to_year`` bound ``iso_year`` inclusively; ``None`` leaves a bound open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroweek.functions.numeric import exact, rounded
from hydroweek.operators.clean import latest_period, recent_years, slice_area_years
from hydroweek.operators.joins import align_weekly
from hydroweek.operators.ranking import top_k, top_k_per_group
from hydroweek.operators.rollup import summarize
from hydroweek.plans.models import CHANGE_TYPES, Models

TOP_K = 20

# ---------------------------------------------------------------- extracts


def extract_areas(dim: DataFrame) -> DataFrame:
    return dim.select("el_area", "area_number", "area_name", "area_description",
                      "weather_station_count").orderBy("el_area")


def extract_reservoir_trends(trends: DataFrame) -> DataFrame:
    return trends.orderBy("el_area", "observation_date")


def extract_precipitation_trends(trends: DataFrame) -> DataFrame:
    return trends.drop("avg_days_with_data").orderBy("el_area", "week_start_date")


def extract_biggest_changes(changes: DataFrame) -> DataFrame:
    return changes.orderBy("el_area", "observation_date")


# ---------------------------------------------------------------- helpers


def first_area_name(dim: DataFrame) -> Column:
    """Scalar subquery: the name of the area with the lowest code."""
    return dim.agg(F.min_by("area_name", "el_area")).scalar()


def _area(area: str | None, dim: DataFrame) -> Column:
    return F.lit(area) if area is not None else first_area_name(dim)


def year_text(col: str = "iso_year") -> Column:
    return F.col(col).cast("string")


def week_label(col: str = "iso_week") -> Column:
    """'Uke <week>', the week label of the ranked reports."""
    return F.concat(F.lit("Uke "), F.col(col).cast("string"))


# ---------------------------------------------------------------- front page


def latest_reservoir(trends: DataFrame) -> DataFrame:
    """Headline reservoir figures of every area at the table-wide newest date."""
    return latest_period(trends, "observation_date").select(
        "el_area", "area_name", "observation_date", "fill_pct", "fill_pct_prev_year",
        "fill_pct_yoy_change", "fill_status", "hist_median_fill_pct")


def latest_precip(trends: DataFrame) -> DataFrame:
    """Headline rainfall figures of the areas whose week starts on the newest week start."""
    return latest_period(trends, "week_start_date").select(
        "el_area", "area_name", "week_start_date", "weekly_precipitation_mm", "precip_mm_prev_year",
        "precip_yoy_change_mm", "ytd_cumulative_precipitation_mm")


def combined_data(reservoir: DataFrame, precip: DataFrame, area: str | Column) -> DataFrame:
    """Level beside weekly rainfall for one area over the last three reservoir-report years."""
    area_col = area if isinstance(area, Column) else F.lit(area)
    r = recent_years(reservoir, 3).filter(F.col("area_name") == area_col).select(
        "el_area", "iso_year", "iso_week", "observation_date", "fill_pct")
    p = precip.select("el_area", "iso_year", "iso_week", "weekly_precipitation_mm")
    return align_weekly(r, p).select("observation_date", "fill_pct", "weekly_precipitation_mm")


def fill_overview(trends: DataFrame) -> DataFrame:
    return recent_years(trends, 3).select("observation_date", "area_name", "fill_pct")


def precip_overview(trends: DataFrame) -> DataFrame:
    return trends.select("week_start_date", "area_name", "weekly_precipitation_mm")


def cumulative_all(trends: DataFrame) -> DataFrame:
    """Year-to-date rainfall by week, one series labelled '<year> <area name>' per year and area."""
    return trends.filter(F.col("iso_week") <= 53).select(
        "iso_week",
        F.concat(year_text(), F.lit(" "), F.col("area_name")).alias("series_label"),
        "ytd_cumulative_precipitation_mm")


def weekly_panel(reservoir: DataFrame, precip: DataFrame) -> DataFrame:
    """Weekly level and rainfall of every area aligned on ISO year and week."""
    r = reservoir.select("el_area", "area_name", "iso_year", "iso_week", "observation_date",
                         "fill_pct", "fill_status")
    p = precip.select("el_area", "iso_year", "iso_week", "weekly_precipitation_mm",
                      "ytd_cumulative_precipitation_mm")
    return align_weekly(r, p).select(
        "el_area", "area_name", "iso_year", "iso_week", "observation_date", "fill_pct", "fill_status",
        "weekly_precipitation_mm", "ytd_cumulative_precipitation_mm")


# ---------------------------------------------------------------- selection lists


def area_options(source: DataFrame) -> DataFrame:
    """Sorted distinct area names (NULL first when present)."""
    return source.select("area_name").distinct().orderBy(F.col("area_name").asc_nulls_first())


def year_options(source: DataFrame) -> DataFrame:
    """Distinct years as text, newest first (NULL last)."""
    return (source.select("iso_year").distinct()
            .orderBy(F.col("iso_year").desc_nulls_last())
            .select(year_text().alias("iso_year")))


def year_range(trends: DataFrame) -> DataFrame:
    return trends.agg(F.min("iso_year").cast("string").alias("min_year"),
                      F.max("iso_year").cast("string").alias("max_year"))


# ---------------------------------------------------------------- reservoir page


def reservoir_timeline(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return slice_area_years(trends, area, from_year, to_year).select(
        "observation_date", "fill_pct", "hist_min_fill_pct", "hist_max_fill_pct", "hist_median_fill_pct",
        "fill_pct_12w_avg", "fill_pct_prev_year", "fill_pct_change", "fill_pct_yoy_change",
        "fill_status").orderBy("observation_date")


def reservoir_kpis(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return summarize(slice_area_years(trends, area, from_year, to_year), {
        "min_fill": F.min("fill_pct"),
        "max_fill": F.max("fill_pct"),
        "avg_fill": rounded(F.avg(exact("fill_pct")), 1),
        "period_start": F.min("observation_date"),
        "period_end": F.max("observation_date"),
    })


def reservoir_by_week(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return (slice_area_years(trends, area, from_year, to_year).filter(F.col("iso_week") <= 53)
            .select("iso_week", year_text().alias("iso_year"), "fill_pct")
            .orderBy("iso_week", "iso_year"))


def change_timeline(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return (slice_area_years(trends, area, from_year, to_year)
            .select("observation_date", "fill_pct", "fill_pct_change").orderBy("observation_date"))


# ---------------------------------------------------------------- rainfall page


def weekly_precip(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return (slice_area_years(trends, area, from_year, to_year)
            .select("week_start_date", "weekly_precipitation_mm", "precip_12w_avg_mm",
                    "precip_mm_prev_year", "max_daily_precipitation_mm", "avg_rainy_days")
            .orderBy("week_start_date"))


def precip_cumulative(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return (slice_area_years(trends, area, from_year, to_year).filter(F.col("iso_week") <= 53)
            .select("iso_week", year_text().alias("iso_year"), "ytd_cumulative_precipitation_mm")
            .orderBy("iso_week", "iso_year"))


def precip_kpis(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return summarize(slice_area_years(trends, area, from_year, to_year), {
        "total_mm": rounded(F.sum(exact("weekly_precipitation_mm")), 0),
        "max_week_mm": rounded(F.max(exact("weekly_precipitation_mm")), 1),
        "avg_week_mm": rounded(F.avg(exact("weekly_precipitation_mm")), 1),
        "max_day_mm": rounded(F.max(exact("max_daily_precipitation_mm")), 1),
        "avg_rainy_days_per_week": rounded(F.avg(exact("avg_rainy_days")), 1),
    })


def precip_yoy(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return (slice_area_years(trends, area, from_year, to_year)
            .filter(F.col("precip_yoy_change_mm").isNotNull())
            .select("week_start_date", "precip_yoy_change_mm").orderBy("week_start_date"))


def precip_by_week(trends: DataFrame, area, from_year=None, to_year=None) -> DataFrame:
    return (slice_area_years(trends, area, from_year, to_year).filter(F.col("iso_week") <= 53)
            .select("iso_week", year_text().alias("iso_year"), "weekly_precipitation_mm")
            .orderBy("iso_week", "iso_year"))


# ---------------------------------------------------------------- extreme weeks


def _fill_change_order() -> list[Column]:
    return [F.abs("fill_pct_change").desc_nulls_last(), F.col("observation_date").asc_nulls_last(),
            F.col("el_area").asc_nulls_last()]


def _wettest_order() -> list[Column]:
    return [F.col("weekly_precipitation_mm").desc_nulls_last(), F.col("observation_date").asc_nulls_last(),
            F.col("el_area").asc_nulls_last()]


def top_reservoir_changes(changes: DataFrame, area, from_year=None, to_year=None, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest absolute weekly fill changes, sign kept; ties by date, then area."""
    rows = slice_area_years(changes, area, from_year, to_year).filter(F.col("change_type") == CHANGE_TYPES[0])
    return top_k(rows, _fill_change_order(), k).select(
        "rank", year_text().alias("year"), F.col("observation_date").alias("date"),
        week_label().alias("week_label"), "fill_pct_change", "fill_pct").orderBy("rank")


def top_precip_weeks(changes: DataFrame, area, from_year=None, to_year=None, k: int = TOP_K) -> DataFrame:
    """The ``k`` wettest area weeks, NULL last; ties by date, then area."""
    rows = slice_area_years(changes, area, from_year, to_year).filter(F.col("change_type") == CHANGE_TYPES[1])
    return top_k(rows, _wettest_order(), k).select(
        "rank", year_text().alias("year"), F.col("observation_date").alias("date"),
        week_label().alias("week_label"), "weekly_precipitation_mm").orderBy("rank")


def top_precip_weeks_by_area(changes: DataFrame, k: int = TOP_K) -> DataFrame:
    rows = changes.filter(F.col("change_type") == CHANGE_TYPES[1])
    return top_k_per_group(rows, ["el_area"], _wettest_order()[:2], k).select(
        "el_area", "area_name", "rank", "iso_year", "iso_week", "observation_date", "weekly_precipitation_mm")


def top_fill_changes_by_area(changes: DataFrame, k: int = TOP_K) -> DataFrame:
    rows = changes.filter(F.col("change_type") == CHANGE_TYPES[0])
    return top_k_per_group(rows, ["el_area"], _fill_change_order()[:2], k).select(
        "el_area", "area_name", "rank", "iso_year", "iso_week", "observation_date", "fill_pct_change", "fill_pct")


# ---------------------------------------------------------------- runnable queries over a data folder

_SOURCES = ("rpt_reservoir_trends", "rpt_precipitation_trends", "rpt_biggest_changes")


def _models(spark: SparkSession, data_dir: str) -> Models:
    return Models.from_dir(spark, data_dir)


def _rain_of(models: Models, area: str | None) -> tuple[Models, Column]:
    """Models that read the rainfall of one area alone, and its name.

    Names are joined last, so a filter on them would not reach the readings; the few areas are
    looked up first.
    """
    areas = models.stg_areas.select("el_area", "area_name").filter(F.col("el_area").isNotNull()).distinct().collect()
    if area is None and areas:
        area = min(areas, key=lambda row: row.el_area).area_name
    return models.for_areas([row.el_area for row in areas if row.area_name == area]), F.lit(area).cast("string")


def run_latest_reservoir(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_reservoir(_models(spark, data_dir).rpt_reservoir_trends)


def run_latest_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_precip(_models(spark, data_dir).rpt_precipitation_trends)


def run_combined_data(spark: SparkSession, data_dir: str, area: str | None = None) -> DataFrame:
    m, name = _rain_of(_models(spark, data_dir), area)
    return combined_data(m.rpt_reservoir_trends, m.rpt_precipitation_trends, name)


def run_fill_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_overview(_models(spark, data_dir).rpt_reservoir_trends)


def run_precip_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return precip_overview(_models(spark, data_dir).rpt_precipitation_trends)


def run_cumulative_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_all(_models(spark, data_dir).rpt_precipitation_trends)


def run_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(spark, data_dir)
    return weekly_panel(m.rpt_reservoir_trends, m.rpt_precipitation_trends)


def run_area_options(spark: SparkSession, data_dir: str, source: str = _SOURCES[0]) -> DataFrame:
    if source not in _SOURCES:
        raise ValueError(f"source must be one of {_SOURCES}")
    return area_options(_models(spark, data_dir).model(source))


def run_year_options(spark: SparkSession, data_dir: str, source: str = _SOURCES[0]) -> DataFrame:
    if source not in _SOURCES:
        raise ValueError(f"source must be one of {_SOURCES}")
    return year_options(_models(spark, data_dir).model(source))


def run_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_range(_models(spark, data_dir).rpt_reservoir_trends)


def _sliced(report, mart: str):
    def run(spark: SparkSession, data_dir: str, area: str | None = None, from_year: int | None = None,
            to_year: int | None = None) -> DataFrame:
        m = _models(spark, data_dir)
        if mart == "rpt_reservoir_trends":
            return report(m.model(mart), _area(area, m.dim_el_area), from_year, to_year)
        m, name = _rain_of(m, area)
        return report(m.model(mart), name, from_year, to_year)
    run.__name__ = f"run_{report.__name__}"
    run.__doc__ = f"{report.__name__} over the {mart} of a data folder (see the report function)."
    return run


run_reservoir_timeline = _sliced(reservoir_timeline, "rpt_reservoir_trends")
run_reservoir_kpis = _sliced(reservoir_kpis, "rpt_reservoir_trends")
run_reservoir_by_week = _sliced(reservoir_by_week, "rpt_reservoir_trends")
run_change_timeline = _sliced(change_timeline, "rpt_reservoir_trends")
run_weekly_precip = _sliced(weekly_precip, "rpt_precipitation_trends")
run_precip_cumulative = _sliced(precip_cumulative, "rpt_precipitation_trends")
run_precip_kpis = _sliced(precip_kpis, "rpt_precipitation_trends")
run_precip_yoy = _sliced(precip_yoy, "rpt_precipitation_trends")
run_precip_by_week = _sliced(precip_by_week, "rpt_precipitation_trends")
run_top_reservoir_changes = _sliced(top_reservoir_changes, "rpt_biggest_changes")
run_top_precip_weeks = _sliced(top_precip_weeks, "rpt_biggest_changes")


def run_top_precip_weeks_by_area(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return top_precip_weeks_by_area(_models(spark, data_dir).rpt_biggest_changes, k)


def run_top_fill_changes_by_area(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return top_fill_changes_by_area(_models(spark, data_dir).rpt_biggest_changes, k)
