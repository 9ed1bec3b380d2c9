"""Jobs over weather files, weather readings and municipality attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.plans import attributes as attr
from epipanel.plans import deliveries as dl
from epipanel.plans import panel as pn
from epipanel.plans import weather as wt
from epipanel.session import new_run_dir
from epipanel.sources.sinks import write_parquet
from epipanel.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_readings")


def weather_header_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty header field of each weather file: raw name, clean name and the measure it feeds."""
    return wt.header_columns(read_table(spark, tables_dir, "weather_files"))


def weather_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather files grouped by their ordered clean header names, so each group can be scanned binding columns by name."""
    return wt.file_layouts(read_table(spark, tables_dir, "weather_files"))


def ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings keyed by municipality and date, one row per dated line; written as the readings table."""
    run = new_run_dir(spark, "ingest_weather")
    return write_parquet(wt.typed_readings(_readings(spark, tables_dir)), f"{run}/readings")


def load_weather_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed values of every measure in the delimited weather files; writes lines, rejected lines and uploads, and the result."""
    run = new_run_dir(spark, "load_weather_deliveries")
    uploads = read_table(spark, tables_dir, "weather_uploads")
    lines = write_parquet(dl.delivered_lines(uploads), f"{run}/lines")
    write_parquet(lines.where("obs_date is null").drop("cells"), f"{run}/rejected_lines")
    write_parquet(uploads.drop("content").join(lines.where("obs_date is not null"), "upload_id", "left_anti"), f"{run}/rejected_uploads")
    return write_parquet(dl.smoothed_measures(dl.current_deliveries(lines)), f"{run}/smoothed")


def weather_upload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, repeated and changed uploads of weather files, with the days each adds, removes or corrects."""
    uploads = read_table(spark, tables_dir, "weather_uploads")
    lines = write_parquet(dl.delivered_lines(uploads).drop("line"), f"{new_run_dir(spark, 'weather_upload_changes')}/lines")
    return dl.upload_changes(uploads, lines)


def duplicate_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality-days with more than one dated line, how many files they come from, and whether the cells agree."""
    return wt.duplicate_days(_readings(spark, tables_dir))


def weather_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage per municipality: first and last reading day, days present, calendar days missing, files."""
    return wt.calendar_gaps(_readings(spark, tables_dir))


def trailing_weather_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each measure over the previous 7 and 10 reading days of a municipality, current day excluded."""
    return wt.trailing_means(wt.daily_readings(wt.typed_readings(_readings(spark, tables_dir))))


def smoothed_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing means with gaps back-filled, then forward-filled, per municipality; written as the smoothed table."""
    run = new_run_dir(spark, "smoothed_weather")
    sm = wt.smoothed(wt.daily_readings(wt.typed_readings(_readings(spark, tables_dir))))
    return write_parquet(sm, f"{run}/smoothed")


def weather_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality and month: reading days, mean temperature and total rain."""
    return wt.monthly_summary(wt.daily_readings(wt.typed_readings(_readings(spark, tables_dir))))


def ingest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribute table with the join key (code without check digit) and every indicator as a finite number."""
    return attr.clean_attributes(read_table(spark, tables_dir, "municipalities"))


def attribute_indicator_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text indicator: rows, nulls, values holding a number, and values the cleaning turns into 0."""
    return attr.indicator_profile(read_table(spark, tables_dir, "municipalities"))


def entities_without_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities with weather readings but no attribute row, whose indicators become 0 in the panel."""
    days = wt.dated_lines(_readings(spark, tables_dir))
    keys = attr.clean_attributes(read_table(spark, tables_dir, "municipalities"))
    return pn.entities_without_attributes(days, keys)


# DuckDB statements stating what the jobs above return (tests compare them).
_MEASURES = ["precip_total_mm", "temp_max_c", "temp_mean_c", "temp_min_c", "humidity_mean_pct", "wind_mean_ms"]


def _parsed_cell(c: str) -> str:
    text = rf"replace(regexp_replace({c}, '^\s+|\s+$', '', 'g'), ',', '.')"
    return rf"CASE WHEN regexp_full_match({text}, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST({text} AS DOUBLE) END"


# Typed weather lines with a real reading date.
TYPED_READINGS_CTE = r"""
typed AS (
  SELECT regexp_extract(file_name, '^([^.\-]*)', 1) AS entity,
         CAST(try_strptime(data_medicao, '%Y-%m-%d') AS DATE) AS obs_date, file_name, line_no,
         """ + ",\n         ".join(f"{_parsed_cell(m)} AS {m}" for m in _MEASURES) + r"""
  FROM weather_readings
  WHERE regexp_full_match(data_medicao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(data_medicao, '%Y-%m-%d') IS NOT NULL
)"""

# One row per (entity, day), each measure the mean of its non-null values.
DAILY_READINGS_CTE = TYPED_READINGS_CTE + """,
daily AS (
  SELECT entity, obs_date, """ + ", ".join(f"avg({m}) AS {m}" for m in _MEASURES) + """
  FROM typed GROUP BY entity, obs_date
)"""

_MEANS = [f"{m}_ma{n}" for m in _MEASURES for n in (7, 10)]

TRAILING_MEANS_CTE = DAILY_READINGS_CTE + """,
means AS (
  SELECT entity, obs_date, """ + ",\n         ".join(
    f"avg({m}) OVER (PARTITION BY entity ORDER BY obs_date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS {m}_ma{n}"
    for m in _MEASURES for n in (7, 10)) + """
  FROM daily
)"""

SMOOTHED_WEATHER_CTE = TRAILING_MEANS_CTE + """,
smoothed AS (
  SELECT entity, obs_date, """ + ",\n         ".join(
    f"coalesce(first_value({c} IGNORE NULLS) OVER (PARTITION BY entity ORDER BY obs_date "
    f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), last_value({c} IGNORE NULLS) OVER "
    f"(PARTITION BY entity ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}"
    for c in _MEANS) + """
  FROM means
)"""

INGEST_WEATHER_SQL = f"""
WITH {TYPED_READINGS_CTE}
SELECT entity, obs_date, file_name, line_no, {", ".join(_MEASURES)} FROM typed
"""

TRAILING_WEATHER_MEANS_SQL = f"""
WITH {TRAILING_MEANS_CTE}
SELECT entity, obs_date, {", ".join(_MEANS)} FROM means
"""

SMOOTHED_WEATHER_SQL = f"""
WITH {SMOOTHED_WEATHER_CTE}
SELECT entity, obs_date, {", ".join(_MEANS)} FROM smoothed
"""

WEATHER_MONTHLY_SUMMARY_SQL = f"""
WITH {DAILY_READINGS_CTE}
SELECT entity, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS n_days,
       avg(temp_mean_c) AS temp_mean, sum(precip_total_mm) AS precip_total
FROM daily GROUP BY 1, 2
"""

DUPLICATE_WEATHER_DAYS_SQL = f"""
WITH {TYPED_READINGS_CTE}, raw AS (
  SELECT regexp_extract(file_name, '^([^.\\-]*)', 1) AS entity,
         CAST(try_strptime(data_medicao, '%Y-%m-%d') AS DATE) AS obs_date, file_name,
         {", ".join(_MEASURES)}
  FROM weather_readings
  WHERE regexp_full_match(data_medicao, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(data_medicao, '%Y-%m-%d') IS NOT NULL
)
SELECT entity, obs_date, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
       count(DISTINCT ({", ".join(f"coalesce({m}, chr(0))" for m in _MEASURES)})) = 1 AS same_values
FROM raw GROUP BY entity, obs_date HAVING count(*) >= 2
"""

WEATHER_CALENDAR_GAPS_SQL = f"""
WITH {TYPED_READINGS_CTE}
SELECT entity, min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT obs_date) AS n_days,
       CAST((max(obs_date) - min(obs_date) + 1) - count(DISTINCT obs_date) AS BIGINT) AS missing_days,
       count(DISTINCT file_name) AS n_files
FROM typed GROUP BY entity
"""

_CLEAN_NAME = r"regexp_replace(regexp_replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), '[^\p{L}\p{Nd}_\s]', '', 'g'), '\s+', '_', 'g')"

WEATHER_HEADER_COLUMNS_SQL = r"""
WITH f AS (
  SELECT file_name, CAST(generate_subscripts(string_split(header, ';'), 1) AS INTEGER) AS position,
         unnest(string_split(header, ';')) AS raw_name
  FROM weather_files
), m(raw, measure) AS (VALUES
  ('CHUVA ACUMULADA NO DIA (mm)', 'precip_total_mm'),
  ('TEMP. MAXIMA DO DIA (°C)', 'temp_max_c'),
  ('TEMP. MEDIA DO DIA (°C)', 'temp_mean_c'),
  ('TEMP. MINIMA DO DIA (°C)', 'temp_min_c'),
  ('UMIDADE MEDIA DO DIA (%)', 'humidity_mean_pct'),
  ('VENTO MEDIO DO DIA (m/s)', 'wind_mean_ms'))
SELECT file_name, position, raw_name, """ + _CLEAN_NAME + r""" AS column_name, m.measure
FROM f LEFT JOIN m ON regexp_replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') = m.raw
WHERE regexp_replace(raw_name, '^\s+|\s+$', '', 'g') <> ''
"""

WEATHER_FILE_LAYOUTS_SQL = r"""
WITH f AS (
  SELECT file_name, list_filter(list_transform(string_split(header, ';'),
           lambda raw_name: """ + _CLEAN_NAME + r"""), lambda n: n <> '') AS names
  FROM weather_files
)
SELECT array_to_string(names, ';') AS layout, CAST(len(names) AS INTEGER) AS n_fields,
       count(*) AS n_files, min(file_name) AS first_file
FROM f GROUP BY 1, 2
"""

# Attribute rows keyed by entity, indicators coerced to finite numbers.
_NUMBER = r"TRY_CAST(NULLIF(regexp_extract(replace(CAST({c} AS VARCHAR), ',', '.'), '([-+]?[0-9]*\.?[0-9]+)', 1), '') AS DOUBLE)"


def _finite(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR NOT isfinite({x}) THEN 0.0 ELSE {x} END"


CLEAN_ATTRIBUTES_CTE = """
attrs AS (
  SELECT CAST(CAST(floor(codigo_ibge / 10) AS BIGINT) AS VARCHAR) AS entity, codigo_ibge,
         """ + ",\n         ".join(
    f"{_finite(f'CAST({c} AS DOUBLE)')} AS {c}" if c in ("populacao", "ips_geral", "leitos_por_mil")
    else f"{_finite(_NUMBER.format(c=c))} AS {c}"
    for c in ["populacao", "ips_geral", "saneamento_pct", "leitos_por_mil", "mortalidade_infantil", "nome", "uf"]) + """
  FROM municipalities
)"""

INGEST_ATTRIBUTES_SQL = f"""
WITH {CLEAN_ATTRIBUTES_CTE}
SELECT entity, populacao, ips_geral, saneamento_pct, leitos_por_mil, mortalidade_infantil, nome, uf FROM attrs
"""

ATTRIBUTE_INDICATOR_PROFILE_SQL = "\nUNION ALL\n".join(
    rf"""SELECT '{c}' AS column_name, count(*) AS n_rows,
       CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null,
       CAST(sum(CASE WHEN regexp_matches(replace({c}, ',', '.'), '[-+]?[0-9]*\.?[0-9]+') THEN 1 ELSE 0 END) AS BIGINT) AS n_parsed,
       CAST(count(*) - sum(CASE WHEN regexp_matches(replace({c}, ',', '.'), '[-+]?[0-9]*\.?[0-9]+') THEN 1 ELSE 0 END) AS BIGINT) AS n_zeroed
FROM municipalities"""
    for c in ["saneamento_pct", "mortalidade_infantil", "nome", "uf"])

ENTITIES_WITHOUT_ATTRIBUTES_SQL = f"""
WITH {TYPED_READINGS_CTE}
SELECT entity, count(DISTINCT obs_date) AS n_days FROM typed
WHERE entity NOT IN (SELECT CAST(CAST(floor(codigo_ibge / 10) AS BIGINT) AS VARCHAR) FROM municipalities)
GROUP BY entity
"""


# Upload cut-offs of the repeated incremental runs; one more run, up to the latest arrival, covers every file.
INCREMENTAL_CUTOFFS = ["2023-01-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 00:00:00"]


def incremental_weather_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add weather files in runs by upload time and refresh the touched municipalities."""
    from epipanel.streaming.incremental import weather_load

    state = new_run_dir(spark, "incremental_weather_load")
    files = read_table(spark, tables_dir, "weather_files")
    readings = _readings(spark, tables_dir)
    current = None
    latest = files.agg(F.max("uploaded_at").cast("string")).first()[0]
    for cutoff in [*(c for c in INCREMENTAL_CUTOFFS if latest is None or c < latest), *([latest] if latest else [])]:
        current = weather_load(spark, files, readings, state, cutoff)
    return current
