"""Jobs that build the panel and the training set, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.plans import attributes as attr
from epipanel.plans import notifications as nt
from epipanel.plans import panel as pn
from epipanel.plans import weather as wt
from epipanel.operators.asof import attach_earlier
from epipanel.session import new_run_dir, small_files_packed
from epipanel.jobs.notifications import VALID_LINES_CTE
from epipanel.jobs.weather import CLEAN_ATTRIBUTES_CTE, DAILY_READINGS_CTE, SMOOTHED_WEATHER_CTE, TYPED_READINGS_CTE
from epipanel.plans.attributes import INDICATORS as _IND
from epipanel.plans.weather import MEAN_COLUMNS as _MEANS
from epipanel.sources.feeds import load_table, scan_readings
from epipanel.sources.sinks import write_csv, write_parquet
from epipanel.sources.tables import MEASURES, read_table


def inputs_of(notifications: DataFrame, readings: DataFrame, municipalities: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(smoothed weather, daily counts, attributes by entity) as lazy plans over the three feeds."""
    return (wt.smoothed(wt.daily_readings(wt.typed_readings(readings))), nt.daily_counts(nt.valid_lines(notifications)),
            attr.attributes_by_entity(municipalities))


def panel_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return inputs_of(*[read_table(spark, tables_dir, t) for t in ("case_notifications", "weather_readings", "municipalities")])


def write_panel_tables(inputs: tuple[DataFrame, DataFrame, DataFrame], run: str) -> DataFrame:
    """Write the daily counts, the smoothed weather and the panel (delimited text with a header)."""
    smooth, counts, attributes = inputs
    counts = write_parquet(counts, f"{run}/daily_counts")
    smooth = write_parquet(smooth, f"{run}/smoothed_weather")
    return write_csv(pn.join_panel(smooth, counts, attributes), f"{run}/panel")


def panel_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel as one lazy plan over the feed tables."""
    return pn.join_panel(*panel_inputs(spark, tables_dir))


def write_training_table(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Write the training set, built in one plan from the feed tables."""
    smooth, counts, attributes = panel_inputs(spark, tables_dir)
    return write_parquet(pn.training_set(pn.join_panel(smooth, counts, attributes)), f"{run}/training_set")


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The municipality-by-day panel; writes the daily counts, the smoothed weather and the panel (with a header)."""
    return write_panel_tables(panel_inputs(spark, tables_dir), new_run_dir(spark, "build_panel"))


def panel_from_files(spark: SparkSession, notifications: str, weather: str, attributes: str) -> DataFrame:
    """The same panel from delivered files, each argument a path pattern; also writes the weather lines that can't be read."""
    run = new_run_dir(spark, "panel_from_files")
    with small_files_packed(spark):
        readings = write_parquet(scan_readings(spark, weather), f"{run}/weather_lines")
    write_parquet(readings.where("error is not null").select("file_name", "text", "error"), f"{run}/rejected_weather_lines")
    inputs = inputs_of(load_table(spark, notifications, "case_notifications"), readings.where("error is null"),
                       load_table(spark, attributes, "municipalities"))
    return write_panel_tables(inputs, run)


def panel_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column count of the built panel."""
    return pn.shape(pn.join_panel(*panel_inputs(spark, tables_dir)))


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, lags and calendar features per municipality from the panel, complete rows only; written as a table."""
    return write_training_table(spark, tables_dir, new_run_dir(spark, "build_training_set"))


def case_days_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case day with the latest earlier weather and the means of the seven days before, whether or not it has a reading itself."""
    counts = nt.daily_counts(nt.valid_lines(read_table(spark, tables_dir, "case_notifications")))
    daily = wt.daily_readings(wt.typed_readings(read_table(spark, tables_dir, "weather_readings")))
    return attach_earlier(counts, daily, ["entity"], "obs_date", MEASURES)


def unmatched_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality: valid cases, cases on days without a reading (lost from the panel), and whether it has readings."""
    valid = nt.valid_lines(read_table(spark, tables_dir, "case_notifications"))
    days = wt.dated_lines(read_table(spark, tables_dir, "weather_readings"))
    return pn.unmatched_cases(valid, days)


def case_weather_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality: panel rows and Pearson correlation of cases with the 7-day mean temperature."""
    return pn.case_weather_correlation(pn.join_panel(*panel_inputs(spark, tables_dir)))


# DuckDB statements stating what the jobs above return (tests compare them).

PANEL_CTE = SMOOTHED_WEATHER_CTE + "," + VALID_LINES_CTE + "," + CLEAN_ATTRIBUTES_CTE + """,
counts AS (SELECT entity, obs_date, count(*) AS cases FROM valid GROUP BY entity, obs_date),
attr1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY codigo_ibge) AS rn FROM attrs) WHERE rn = 1
),
panel AS (
  SELECT s.entity, s.obs_date, CAST(coalesce(c.cases, 0) AS BIGINT) AS cases,
         """ + ", ".join(f"coalesce(s.{m}, 0.0) AS {m}" for m in _MEANS) + """,
         """ + ", ".join(f"coalesce(a.{c}, 0.0) AS {c}" for c in _IND) + """
  FROM smoothed s
  LEFT JOIN counts c ON c.entity = s.entity AND c.obs_date = s.obs_date
  LEFT JOIN attr1 a ON a.entity = s.entity
)"""

TRAINING_SET_CTE = PANEL_CTE + """,
feats AS (
  SELECT entity, obs_date, """ + ", ".join(_MEANS + _IND) + """,
         lag(cases, 2) OVER w AS lag_2, lag(cases, 4) OVER w AS lag_4, lag(cases, 7) OVER w AS lag_7,
         CAST(month(obs_date) AS INTEGER) AS mes, CAST(isodow(obs_date) - 1 AS INTEGER) AS dia_da_semana,
         sin(2 * pi() * month(obs_date) / 12) AS sin_mes, cos(2 * pi() * month(obs_date) / 12) AS cos_mes,
         CAST(lead(cases, 1) OVER w AS DOUBLE) AS label
  FROM panel
  WINDOW w AS (PARTITION BY entity ORDER BY obs_date)
),
training AS (SELECT * FROM feats WHERE lag_7 IS NOT NULL AND label IS NOT NULL)"""

BUILD_PANEL_SQL = f"WITH {PANEL_CTE}\nSELECT * FROM panel\n"

PANEL_SHAPE_SQL = f"WITH {PANEL_CTE}\nSELECT count(*) AS n_rows, 22 AS n_columns FROM panel\n"

BUILD_TRAINING_SET_SQL = f"WITH {TRAINING_SET_CTE}\nSELECT * FROM training\n"

CASE_WEATHER_CORRELATION_SQL = f"""
WITH {PANEL_CTE}
SELECT entity, count(*) AS n_rows,
       CASE WHEN count(*) >= 2 AND var_pop(cases) > 0 AND var_pop(temp_mean_c_ma7) > 0
            THEN covar_pop(cases, temp_mean_c_ma7) / (sqrt(var_pop(cases)) * sqrt(var_pop(temp_mean_c_ma7))) END AS corr
FROM panel GROUP BY entity
"""

UNMATCHED_CASE_COUNTS_SQL = f"""
WITH {VALID_LINES_CTE}, {TYPED_READINGS_CTE.strip()},
days AS (SELECT DISTINCT entity, obs_date FROM typed),
ents AS (SELECT DISTINCT entity FROM typed)
SELECT v.entity, count(*) AS cases_total,
       CAST(sum(CASE WHEN d.entity IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS cases_unmatched,
       bool_or(e.entity IS NOT NULL) AS has_weather
FROM valid v
LEFT JOIN days d ON d.entity = v.entity AND d.obs_date = v.obs_date
LEFT JOIN ents e ON e.entity = v.entity
GROUP BY v.entity
"""


def reference_order_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked training table: fills, lags and label across municipalities in file order, for parity checks."""
    from epipanel.plans.stacked import stacked_panel

    typed = wt.typed_readings(read_table(spark, tables_dir, "weather_readings"))
    valid = nt.valid_lines(read_table(spark, tables_dir, "case_notifications"))
    counts = nt.daily_counts(valid, ("source_file", "entity", "obs_date"))
    attributes = attr.attributes_by_entity(read_table(spark, tables_dir, "municipalities"))
    run = new_run_dir(spark, "reference_order_panel")
    return write_parquet(stacked_panel(typed, counts, attributes, run), f"{run}/stacked_panel")

_EARLIER = "FROM daily r WHERE r.entity = c.entity AND r.obs_date < c.obs_date"
CASE_DAYS_WITH_WEATHER_SQL = f"""
WITH {VALID_LINES_CTE}, {DAILY_READINGS_CTE},
counts AS (SELECT entity, obs_date, count(*) AS cases FROM valid GROUP BY ALL),
dated AS (SELECT *, (SELECT max(r.obs_date) {_EARLIER}) AS reading_date FROM counts c)
SELECT c.entity, c.obs_date, c.cases, c.reading_date, CAST(c.obs_date - c.reading_date AS INT) AS age_days,
       {", ".join(f"r.{m} AS {m}_last" for m in MEASURES)},
       {", ".join(f"(SELECT avg(r.{m}) {_EARLIER} AND r.obs_date >= c.obs_date - 7) AS {m}_7d" for m in MEASURES)}
FROM dated c LEFT JOIN daily r ON r.entity = c.entity AND r.obs_date = c.reading_date
"""
