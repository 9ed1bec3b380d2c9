"""Weather files and readings: header names, layouts, typed readings, coverage, smoothing.

Readings are keyed by the municipality code at the start of their file name.
Measures bind by column name.  A municipality with two overlapping files can
have several lines per day; the smoothing merges them into one row per
(entity, day) first, then every window runs per entity in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.calendar import month_start
from epipanel.functions.names import clean_name_expr, measure_for_raw_name
from epipanel.functions.parsing import key_from_file_name, parse_decimal, parse_iso_date, strip_space
from epipanel.operators.windows import fill_gaps, trailing_mean_columns
from epipanel.sources.tables import MEASURES

MEAN_WINDOWS = (7, 10)
MEAN_COLUMNS = [f"{m}_ma{n}" for m in MEASURES for n in MEAN_WINDOWS]


def header_columns(files: DataFrame) -> DataFrame:
    """One row per non-empty header field: position, raw name, clean name and measure fed."""
    fields = files.select("file_name", F.posexplode(F.split("header", ";", -1)).alias("pos", "raw_name"))
    kept = fields.where(strip_space("raw_name") != "")
    return kept.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                       clean_name_expr("raw_name").alias("column_name"),
                       measure_for_raw_name("raw_name").alias("measure"))


def file_layouts(files: DataFrame) -> DataFrame:
    """Group files by their ordered list of clean, non-empty header names."""
    names = F.filter(F.transform(F.split("header", ";", -1), lambda f: clean_name_expr(f)), lambda n: n != "")
    with_layout = files.select("file_name", F.array_join(names, ";").alias("layout"),
                               F.size(names).cast("int").alias("n_fields"))
    return with_layout.groupBy("layout", "n_fields").agg(F.count(F.lit(1)).alias("n_files"),
                                                          F.min("file_name").alias("first_file")).select(
        "layout", "n_fields", "n_files", "first_file")


def parse_measures(df: DataFrame) -> list:
    return [parse_decimal(m).alias(m) for m in MEASURES]


def typed_readings(readings: DataFrame) -> DataFrame:
    """One row per line with a real reading date: entity, date, file, line and six doubles."""
    typed = readings.select(key_from_file_name("file_name").alias("entity"),
                            parse_iso_date("data_medicao").alias("obs_date"),
                            "file_name", "line_no", *parse_measures(readings))
    return typed.where(F.col("obs_date").isNotNull())


def dated_lines(readings: DataFrame) -> DataFrame:
    """Entity, date and file of lines with a real reading date (no measure parsing)."""
    return (readings.select(key_from_file_name("file_name").alias("entity"),
                            parse_iso_date("data_medicao").alias("obs_date"), "file_name")
                    .where(F.col("obs_date").isNotNull()))


def daily_readings(typed: DataFrame) -> DataFrame:
    """One row per (entity, day): each measure the mean of its non-null values."""
    return typed.groupBy("entity", "obs_date").agg(*[F.avg(m).alias(m) for m in MEASURES])


def trailing_means(daily: DataFrame, windows=MEAN_WINDOWS) -> DataFrame:
    """Mean of each measure over the previous 7 and 10 rows of the same entity."""
    means = trailing_mean_columns(list(MEASURES), ["entity"], ["obs_date"], windows)
    return daily.select("entity", "obs_date", *means)


def smoothed(daily: DataFrame) -> DataFrame:
    """Trailing means with gaps back-filled, then forward-filled, per entity."""
    return fill_gaps(trailing_means(daily), MEAN_COLUMNS, ["entity"], ["obs_date"])


def duplicate_days(readings: DataFrame) -> DataFrame:
    """(entity, day) pairs with more than one dated line, and whether the lines agree."""
    lines = readings.select(key_from_file_name("file_name").alias("entity"),
                            parse_iso_date("data_medicao").alias("obs_date"), "file_name",
                            F.struct(*MEASURES).alias("cells")).where(F.col("obs_date").isNotNull())
    g = lines.groupBy("entity", "obs_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("cells").alias("lo"), F.max("cells").alias("hi"),
    )
    return g.where(F.col("n_lines") >= 2).select(
        "entity", "obs_date", "n_lines", "n_files", F.col("lo").eqNullSafe(F.col("hi")).alias("same_values"))


def calendar_gaps(readings: DataFrame) -> DataFrame:
    d = dated_lines(readings)
    g = d.groupBy("entity").agg(F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
                                F.count_distinct("obs_date").alias("n_days"),
                                F.count_distinct("file_name").alias("n_files"))
    span = F.datediff("last_date", "first_date") + 1
    return g.select("entity", "first_date", "last_date", "n_days",
                    (span - F.col("n_days")).cast("bigint").alias("missing_days"), "n_files")


def monthly_summary(daily: DataFrame) -> DataFrame:
    m = daily.select("entity", month_start("obs_date").alias("month"), "temp_mean_c", "precip_total_mm")
    return m.groupBy("entity", "month").agg(F.count(F.lit(1)).alias("n_days"),
                                            F.avg("temp_mean_c").alias("temp_mean"),
                                            F.sum("precip_total_mm").alias("precip_total"))
