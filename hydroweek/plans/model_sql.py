"""Reference SQL (DuckDB dialect) stating what the models and reports return.

Each constant is one self-contained query over the raw tables registered as views
under their names. They restate the definitions independently of the DataFrame code
and serve as its test oracle. Exact decimal rules are written out: inputs are read
as DECIMAL(24,12), and means use scaled integers rounded half away from zero
(``sign(s) * ((2|s| + d) // 2d)``), because DuckDB divides decimals as doubles.
"""

from __future__ import annotations


def _dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(24,12))"


def _scaled(x: str) -> str:
    return f"CAST({_dec(x)} * 1000000000000 AS HUGEINT)"


def _mean(x: str, places: int, over: str = "") -> str:
    """Exact mean of ``x`` rounded half away from zero to ``places`` decimals, as DOUBLE."""
    s = f"sum({_scaled(x)}){over}"
    n = f"count({x}){over}"
    d = 10 ** (12 - places)
    return (f"(CAST(sign({s}) * ((2 * abs({s}) + {n} * {d}) // (2 * {n} * {d})) AS DOUBLE) "
            f"/ {10 ** places})")


def _round(x: str, places: int) -> str:
    return f"CAST(round({x}, {places}) AS DOUBLE)"


def _pct(x: str) -> str:
    return _round(f"{_dec(x)} * 100", 2)


MODEL_CTES = f"""
WITH areas_doc AS (
  SELECT * FROM power_areas WHERE fetched_at = (SELECT max(fetched_at) FROM power_areas)
), areas__elspot AS (
  SELECT e.navn, e.navn_langt, e.beskrivelse, e.omr_type, e.omrnr
  FROM (SELECT unnest(elspot) AS e FROM areas_doc) u WHERE e IS NOT NULL
), stg_areas AS (
  SELECT 'NO' || CAST(omrnr AS VARCHAR) AS el_area, CAST(omrnr AS INTEGER) AS area_number,
         trim(split_part(beskrivelse, '.', 1)) AS area_name, beskrivelse AS area_description
  FROM areas__elspot
), stg_precipitation AS (
  SELECT station_id, el_area, station_name, reference_time AS observation_date, precipitation_mm,
         quality_code, quality_code = 0 AS is_verified, ingested_at
  FROM precipitation_daily WHERE precipitation_mm IS NOT NULL
), stg_reservoir_stats AS (
  SELECT 'NO' || CAST(omrnr AS VARCHAR) AS el_area, CAST(omrnr AS INTEGER) AS area_number,
         TRY_CAST(dato_id AS DATE) AS observation_date, CAST(iso_aar AS INTEGER) AS iso_year,
         CAST(iso_uke AS INTEGER) AS iso_week, {_pct('fyllingsgrad')} AS fill_pct,
         {_pct('fyllingsgrad_forrige_uke')} AS fill_pct_prev_week, {_pct('endring_fyllingsgrad')} AS fill_pct_change,
         {_round(_dec('kapasitet_t_wh'), 3)} AS capacity_twh, {_round(_dec('fylling_t_wh'), 3)} AS fill_twh
  FROM reservoir_stats WHERE omr_type = 'EL'
), stg_reservoir_bands AS (
  SELECT 'NO' || CAST(omrnr AS VARCHAR) AS el_area, CAST(iso_uke AS INTEGER) AS iso_week,
         {_pct('min_fyllingsgrad')} AS min_fill_pct, {_pct('max_fyllingsgrad')} AS max_fill_pct,
         {_pct('median_fyllings_grad')} AS median_fill_pct
  FROM reservoir_bands WHERE omr_type = 'EL'
), int_stations AS (
  SELECT DISTINCT station_id, station_name, el_area FROM stg_precipitation
), dim_el_area AS (
  SELECT a.el_area, a.area_number, a.area_name, a.area_description,
         CAST(coalesce(c.n, 0) AS BIGINT) AS weather_station_count
  FROM stg_areas a
  LEFT JOIN (SELECT el_area, count(DISTINCT station_id) AS n FROM stg_precipitation GROUP BY el_area) c
    ON c.el_area = a.el_area
), station_weekly_precipitation AS (
  SELECT el_area, station_id, CAST(isoyear(observation_date) AS INTEGER) AS iso_year,
         CAST(week(observation_date) AS INTEGER) AS iso_week,
         min(observation_date) AS week_start_date, max(observation_date) AS week_end_date,
         CAST(count(*) AS BIGINT) AS days_with_data,
         {_round(f"sum({_dec('precipitation_mm')})", 1)} AS weekly_precipitation_mm,
         {_mean('precipitation_mm', 1)} AS avg_daily_precipitation_mm,
         {_round(f"max({_dec('precipitation_mm')})", 1)} AS max_daily_precipitation_mm,
         CAST(count(*) FILTER (WHERE precipitation_mm > 0) AS BIGINT) AS rainy_days
  FROM stg_precipitation WHERE is_verified
  GROUP BY el_area, station_id, isoyear(observation_date), week(observation_date)
), int_precipitation_weekly AS (
  SELECT el_area, iso_year, iso_week, min(week_start_date) AS week_start_date,
         max(week_end_date) AS week_end_date, CAST(count(DISTINCT station_id) AS BIGINT) AS station_count,
         {_mean('weekly_precipitation_mm', 1)} AS weekly_precipitation_mm,
         {_mean('avg_daily_precipitation_mm', 1)} AS avg_daily_precipitation_mm,
         {_round(f"max({_dec('max_daily_precipitation_mm')})", 1)} AS max_daily_precipitation_mm,
         {_mean('rainy_days', 1)} AS avg_rainy_days,
         {_round(f"min({_dec('weekly_precipitation_mm')})", 1)} AS min_station_weekly_mm,
         {_round(f"max({_dec('weekly_precipitation_mm')})", 1)} AS max_station_weekly_mm,
         {_mean('days_with_data', 1)} AS avg_days_with_data
  FROM station_weekly_precipitation GROUP BY el_area, iso_year, iso_week
), int_reservoir_enriched AS (
  SELECT r.el_area, r.area_number, r.observation_date, r.iso_year, r.iso_week, r.fill_pct,
         r.fill_pct_prev_week, r.fill_pct_change, r.capacity_twh, r.fill_twh,
         b.min_fill_pct AS hist_min_fill_pct, b.max_fill_pct AS hist_max_fill_pct,
         b.median_fill_pct AS hist_median_fill_pct,
         {_round(f"{_dec('r.fill_pct')} - {_dec('b.median_fill_pct')}", 2)} AS fill_pct_vs_median,
         CASE WHEN {_dec('r.fill_pct')} <= {_dec('b.min_fill_pct')} THEN 'historic_low'
              WHEN {_dec('r.fill_pct')} < {_dec('b.median_fill_pct')} - 10 THEN 'below_normal'
              WHEN {_dec('r.fill_pct')} <= {_dec('b.median_fill_pct')} + 10 THEN 'normal'
              WHEN {_dec('r.fill_pct')} < {_dec('b.max_fill_pct')} THEN 'above_normal'
              ELSE 'historic_high' END AS fill_status,
         p.fill_pct AS fill_pct_prev_year,
         {_round(f"{_dec('r.fill_pct')} - {_dec('p.fill_pct')}", 2)} AS fill_pct_yoy_change
  FROM stg_reservoir_stats r
  LEFT JOIN stg_reservoir_stats p
    ON p.el_area = r.el_area AND p.iso_week = r.iso_week AND p.iso_year = r.iso_year - 1
  LEFT JOIN stg_reservoir_bands b ON b.el_area = r.el_area AND b.iso_week = r.iso_week
), fct_reservoir_weekly AS (
  SELECT el_area, observation_date, iso_year, iso_week, fill_pct, fill_twh, capacity_twh, fill_pct_change,
         hist_min_fill_pct, hist_max_fill_pct, hist_median_fill_pct, fill_pct_vs_median, fill_status,
         fill_pct_prev_year, fill_pct_yoy_change
  FROM int_reservoir_enriched
), rpt_reservoir_trends AS (
  SELECT f.el_area, d.area_name, f.iso_year, f.iso_week, f.observation_date, f.fill_pct, f.fill_twh,
         f.capacity_twh, f.fill_pct_change, f.fill_status, f.hist_min_fill_pct, f.hist_max_fill_pct,
         f.hist_median_fill_pct, f.fill_pct_vs_median, f.fill_pct_prev_year, f.fill_pct_yoy_change,
         CASE WHEN f.iso_year IS NOT NULL AND f.iso_week IS NOT NULL THEN min(f.fill_pct) OVER ytd END
           AS ytd_min_fill_pct,
         CASE WHEN f.iso_year IS NOT NULL AND f.iso_week IS NOT NULL THEN max(f.fill_pct) OVER ytd END
           AS ytd_max_fill_pct,
         {_mean('f.fill_pct', 2, ' OVER last12')} AS fill_pct_12w_avg
  FROM fct_reservoir_weekly f LEFT JOIN dim_el_area d ON d.el_area = f.el_area
  WINDOW ytd AS (PARTITION BY f.el_area, f.iso_year ORDER BY f.iso_week NULLS LAST
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         last12 AS (PARTITION BY f.el_area ORDER BY f.observation_date NULLS LAST ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), rpt_precipitation_trends AS (
  SELECT w.el_area, d.area_name, w.iso_year, w.iso_week, w.week_start_date, w.week_end_date, w.station_count,
         w.weekly_precipitation_mm, w.avg_daily_precipitation_mm, w.max_daily_precipitation_mm,
         w.avg_rainy_days, w.avg_days_with_data, p.weekly_precipitation_mm AS precip_mm_prev_year,
         {_round(f"{_dec('w.weekly_precipitation_mm')} - {_dec('p.weekly_precipitation_mm')}", 1)} AS precip_yoy_change_mm,
         {_round(f"sum({_dec('w.weekly_precipitation_mm')}) OVER ytd", 1)} AS ytd_cumulative_precipitation_mm,
         {_mean('w.weekly_precipitation_mm', 1, ' OVER last12')} AS precip_12w_avg_mm
  FROM int_precipitation_weekly w
  LEFT JOIN int_precipitation_weekly p
    ON p.el_area = w.el_area AND p.iso_week = w.iso_week AND p.iso_year = w.iso_year - 1
  LEFT JOIN dim_el_area d ON d.el_area = w.el_area
  WINDOW ytd AS (PARTITION BY w.el_area, w.iso_year ORDER BY w.iso_week
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         last12 AS (PARTITION BY w.el_area ORDER BY w.iso_year, w.iso_week ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), rpt_biggest_changes AS (
  SELECT f.el_area, d.area_name, f.iso_year, f.iso_week, f.observation_date, 'reservoir_fill_change' AS change_type,
         f.fill_pct_change, f.fill_pct, CAST(NULL AS DOUBLE) AS weekly_precipitation_mm
  FROM fct_reservoir_weekly f LEFT JOIN dim_el_area d ON d.el_area = f.el_area
  WHERE f.fill_pct_change IS NOT NULL
  UNION ALL
  SELECT w.el_area, d.area_name, w.iso_year, w.iso_week, w.week_start_date, 'precipitation_peak',
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), w.weekly_precipitation_mm
  FROM int_precipitation_weekly w LEFT JOIN dim_el_area d ON d.el_area = w.el_area
), first_area AS (
  SELECT area_name FROM dim_el_area ORDER BY el_area LIMIT 1
)
"""


def _from(model: str) -> str:
    return MODEL_CTES + f"SELECT * FROM {model}"


STG_AREAS_SQL = _from("stg_areas")
STG_PRECIPITATION_SQL = _from("stg_precipitation")
STG_RESERVOIR_STATS_SQL = _from("stg_reservoir_stats")
STG_RESERVOIR_BANDS_SQL = _from("stg_reservoir_bands")
INT_STATIONS_SQL = _from("int_stations")
DIM_EL_AREA_SQL = _from("dim_el_area")
STATION_WEEKLY_PRECIPITATION_SQL = _from("station_weekly_precipitation")
INT_PRECIPITATION_WEEKLY_SQL = _from("int_precipitation_weekly")
INT_RESERVOIR_ENRICHED_SQL = _from("int_reservoir_enriched")
FCT_RESERVOIR_WEEKLY_SQL = _from("fct_reservoir_weekly")
RPT_RESERVOIR_TRENDS_SQL = _from("rpt_reservoir_trends")
RPT_PRECIPITATION_TRENDS_SQL = _from("rpt_precipitation_trends")
RPT_BIGGEST_CHANGES_SQL = _from("rpt_biggest_changes")

# ---------------------------------------------------------------- reports (default area, all years)

LATEST_RESERVOIR_SQL = MODEL_CTES + """
SELECT el_area, area_name, observation_date, fill_pct, fill_pct_prev_year, fill_pct_yoy_change, fill_status,
       hist_median_fill_pct
FROM rpt_reservoir_trends WHERE observation_date = (SELECT max(observation_date) FROM rpt_reservoir_trends)"""

LATEST_PRECIP_SQL = MODEL_CTES + """
SELECT el_area, area_name, week_start_date, weekly_precipitation_mm, precip_mm_prev_year, precip_yoy_change_mm,
       ytd_cumulative_precipitation_mm
FROM rpt_precipitation_trends WHERE week_start_date = (SELECT max(week_start_date) FROM rpt_precipitation_trends)"""

COMBINED_DATA_SQL = MODEL_CTES + """
SELECT r.observation_date, r.fill_pct, p.weekly_precipitation_mm
FROM rpt_reservoir_trends r
JOIN rpt_precipitation_trends p ON p.el_area = r.el_area AND p.iso_year = r.iso_year AND p.iso_week = r.iso_week
WHERE r.area_name = (SELECT area_name FROM first_area)
  AND r.iso_year >= (SELECT max(iso_year) FROM rpt_reservoir_trends) - 2"""

FILL_OVERVIEW_SQL = MODEL_CTES + """
SELECT observation_date, area_name, fill_pct FROM rpt_reservoir_trends
WHERE iso_year >= (SELECT max(iso_year) FROM rpt_reservoir_trends) - 2"""

PRECIP_OVERVIEW_SQL = MODEL_CTES + """
SELECT week_start_date, area_name, weekly_precipitation_mm FROM rpt_precipitation_trends"""

CUMULATIVE_ALL_SQL = MODEL_CTES + """
SELECT iso_week, CAST(iso_year AS VARCHAR) || ' ' || area_name AS series_label, ytd_cumulative_precipitation_mm
FROM rpt_precipitation_trends WHERE iso_week <= 53"""

WEEKLY_PANEL_SQL = MODEL_CTES + """
SELECT r.el_area, r.area_name, r.iso_year, r.iso_week, r.observation_date, r.fill_pct, r.fill_status,
       p.weekly_precipitation_mm, p.ytd_cumulative_precipitation_mm
FROM rpt_reservoir_trends r
JOIN rpt_precipitation_trends p ON p.el_area = r.el_area AND p.iso_year = r.iso_year AND p.iso_week = r.iso_week"""

AREA_OPTIONS_SQL = MODEL_CTES + "SELECT DISTINCT area_name FROM rpt_reservoir_trends"

YEAR_OPTIONS_SQL = MODEL_CTES + "SELECT DISTINCT CAST(iso_year AS VARCHAR) AS iso_year FROM rpt_reservoir_trends"

YEAR_RANGE_SQL = MODEL_CTES + """
SELECT CAST(min(iso_year) AS VARCHAR) AS min_year, CAST(max(iso_year) AS VARCHAR) AS max_year
FROM rpt_reservoir_trends"""

_AREA_FILTER = "area_name = (SELECT area_name FROM first_area)"

RESERVOIR_TIMELINE_SQL = MODEL_CTES + f"""
SELECT observation_date, fill_pct, hist_min_fill_pct, hist_max_fill_pct, hist_median_fill_pct, fill_pct_12w_avg,
       fill_pct_prev_year, fill_pct_change, fill_pct_yoy_change, fill_status
FROM rpt_reservoir_trends WHERE {_AREA_FILTER}"""

RESERVOIR_KPIS_SQL = MODEL_CTES + f"""
SELECT min(fill_pct) AS min_fill, max(fill_pct) AS max_fill, {_mean('fill_pct', 1)} AS avg_fill,
       min(observation_date) AS period_start, max(observation_date) AS period_end
FROM rpt_reservoir_trends WHERE {_AREA_FILTER}"""

RESERVOIR_BY_WEEK_SQL = MODEL_CTES + f"""
SELECT iso_week, CAST(iso_year AS VARCHAR) AS iso_year, fill_pct FROM rpt_reservoir_trends
WHERE {_AREA_FILTER} AND iso_week <= 53"""

CHANGE_TIMELINE_SQL = MODEL_CTES + f"""
SELECT observation_date, fill_pct, fill_pct_change FROM rpt_reservoir_trends WHERE {_AREA_FILTER}"""

WEEKLY_PRECIP_SQL = MODEL_CTES + f"""
SELECT week_start_date, weekly_precipitation_mm, precip_12w_avg_mm, precip_mm_prev_year,
       max_daily_precipitation_mm, avg_rainy_days
FROM rpt_precipitation_trends WHERE {_AREA_FILTER}"""

PRECIP_CUMULATIVE_SQL = MODEL_CTES + f"""
SELECT iso_week, CAST(iso_year AS VARCHAR) AS iso_year, ytd_cumulative_precipitation_mm
FROM rpt_precipitation_trends WHERE {_AREA_FILTER} AND iso_week <= 53"""

PRECIP_KPIS_SQL = MODEL_CTES + f"""
SELECT {_round(f"sum({_dec('weekly_precipitation_mm')})", 0)} AS total_mm,
       {_round(f"max({_dec('weekly_precipitation_mm')})", 1)} AS max_week_mm,
       {_mean('weekly_precipitation_mm', 1)} AS avg_week_mm,
       {_round(f"max({_dec('max_daily_precipitation_mm')})", 1)} AS max_day_mm,
       {_mean('avg_rainy_days', 1)} AS avg_rainy_days_per_week
FROM rpt_precipitation_trends WHERE {_AREA_FILTER}"""

PRECIP_YOY_SQL = MODEL_CTES + f"""
SELECT week_start_date, precip_yoy_change_mm FROM rpt_precipitation_trends
WHERE {_AREA_FILTER} AND precip_yoy_change_mm IS NOT NULL"""

PRECIP_BY_WEEK_SQL = MODEL_CTES + f"""
SELECT iso_week, CAST(iso_year AS VARCHAR) AS iso_year, weekly_precipitation_mm FROM rpt_precipitation_trends
WHERE {_AREA_FILTER} AND iso_week <= 53"""

TOP_RESERVOIR_CHANGES_SQL = MODEL_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY abs(fill_pct_change) DESC NULLS LAST, observation_date, el_area) AS INTEGER)
         AS rank,
       CAST(iso_year AS VARCHAR) AS year, observation_date AS date, 'Uke ' || CAST(iso_week AS VARCHAR) AS week_label,
       fill_pct_change, fill_pct
FROM rpt_biggest_changes WHERE {_AREA_FILTER} AND change_type = 'reservoir_fill_change'
ORDER BY rank LIMIT 20"""

TOP_PRECIP_WEEKS_SQL = MODEL_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY weekly_precipitation_mm DESC NULLS LAST, observation_date, el_area)
         AS INTEGER) AS rank,
       CAST(iso_year AS VARCHAR) AS year, observation_date AS date, 'Uke ' || CAST(iso_week AS VARCHAR) AS week_label,
       weekly_precipitation_mm
FROM rpt_biggest_changes WHERE {_AREA_FILTER} AND change_type = 'precipitation_peak'
ORDER BY rank LIMIT 20"""

TOP_PRECIP_WEEKS_BY_AREA_SQL = MODEL_CTES + """
SELECT el_area, area_name, rank, iso_year, iso_week, observation_date, weekly_precipitation_mm FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY el_area ORDER BY weekly_precipitation_mm DESC NULLS LAST,
                                    observation_date) AS INTEGER) AS rank
  FROM rpt_biggest_changes WHERE change_type = 'precipitation_peak') t
WHERE rank <= 20"""

TOP_FILL_CHANGES_BY_AREA_SQL = MODEL_CTES + """
SELECT el_area, area_name, rank, iso_year, iso_week, observation_date, fill_pct_change, fill_pct FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY el_area ORDER BY abs(fill_pct_change) DESC NULLS LAST,
                                    observation_date) AS INTEGER) AS rank
  FROM rpt_biggest_changes WHERE change_type = 'reservoir_fill_change') t
WHERE rank <= 20"""

COMPUTE_RESERVOIR_BANDS_SQL = MODEL_CTES + """
SELECT el_area, iso_week, min(fill_pct) AS min_fill_pct, max(fill_pct) AS max_fill_pct,
       quantile_disc(fill_pct, 0.5) AS median_fill_pct, CAST(count(*) AS BIGINT) AS n_rows
FROM stg_reservoir_stats WHERE fill_pct IS NOT NULL GROUP BY el_area, iso_week"""
