"""Weather files delivered as whole delimited texts, whatever measures they carry.

A text is a header line and one line per day, fields separated by ``;`` and
optionally double-quoted.  Fields bind by clean header name.  Measures stay in
long form (one row per measure), so a file with a new one needs no new column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.delimited import fields
from epipanel.functions.names import RAW_DATE_NAME, clean_name, clean_name_expr
from epipanel.functions.parsing import key_from_file_name, parse_decimal, parse_iso_date, strip_space
from epipanel.operators.windows import fill_gaps, trailing_mean_columns

# Values of one measure and day that differ by less, relative to their size, are equal.
ROUNDING = 1e-9


def delivered_lines(uploads: DataFrame) -> DataFrame:
    """One row per non-blank data line: its upload, ``obs_date`` (null if not a real date) and ``cells`` (measure, value).

    An upload without a data line gives none.  A cell that the line lacks is null; surplus cells are ignored.
    """
    written = F.filter(F.split("content", r"\r?\n"), lambda line: strip_space(line) != "")
    names = F.transform(fields(F.get("lines", F.lit(0))), clean_name_expr)
    rows = (uploads.select("upload_id", "file_name", "uploaded_at", written.alias("lines"))
            .select("upload_id", "file_name", "uploaded_at", names.alias("names"),
                    F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))).alias("pos", "line"))
            .withColumn("found", fields(F.col("line"))))
    date_name = clean_name(RAW_DATE_NAME)
    date_cell = F.get("found", F.array_position("names", date_name).cast("int") - 1)
    cells = F.filter(F.transform("names", lambda name, k: F.struct(name.alias("measure"), parse_decimal(F.get("found", k)).alias("value"))),
                     lambda cell: ~cell["measure"].isin("", date_name))
    return rows.select("upload_id", "file_name", "uploaded_at", (F.col("pos") + 1).alias("line_no"), "line",
                       parse_iso_date(date_cell).alias("obs_date"), cells.alias("cells"))


def current_deliveries(lines: DataFrame) -> DataFrame:
    """Dated lines of the latest upload of each file that has any."""
    dated = lines.where("obs_date is not null")
    latest = dated.groupBy("file_name").agg(F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"))
    return dated.join(latest.select("upload_id"), "upload_id", "left_semi")


def smoothed_measures(lines: DataFrame) -> DataFrame:
    """Mean value and filled trailing means per municipality, day and measure.

    Every measure of a municipality has a row on each of its days, with a null value where no file gives one.
    """
    keyed = lines.select(key_from_file_name("file_name").alias("entity"), "obs_date", "cells")
    values = (keyed.select("entity", "obs_date", F.inline("cells"))
              .groupBy("entity", "obs_date", "measure").agg(F.avg("value").alias("value")))
    measures = values.groupBy("entity").agg(F.collect_set("measure").alias("measures"))
    days = keyed.select("entity", "obs_date").distinct().join(measures, "entity").select("entity", "obs_date", F.explode("measures").alias("measure"))
    series, order = ["entity", "measure"], ["obs_date"]
    daily = days.join(values, ["entity", "obs_date", "measure"], "left")
    means = daily.select("entity", "obs_date", "measure", "value", *trailing_mean_columns(["value"], series, order, suffix="_ma{n}"))
    means = means.withColumnsRenamed({"value_ma7": "ma7", "value_ma10": "ma10"})
    return fill_gaps(means, ["ma7", "ma10"], series, order).select("entity", "obs_date", "measure", "value", "ma7", "ma10")


def upload_changes(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Each upload against the one before it under the same name: days added, removed and corrected."""
    turn = Window.partitionBy("file_name").orderBy("uploaded_at", "upload_id")
    order = uploads.select("upload_id", "file_name", F.lag("upload_id").over(turn).alias("previous_id"),
                           F.lead("upload_id").over(turn).alias("next_id"))
    values = (lines.where("obs_date is not null").select("upload_id", "obs_date", F.inline_outer("cells"))
              .groupBy("upload_id", "obs_date", "measure").agg(F.avg("value").alias("value")))
    days = values.groupBy("upload_id", "obs_date").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("value").isNotNull(), F.struct("measure", "value")))).alias("measures"))
    later = days.join(order.where("next_id is not null").select("upload_id", "next_id"), "upload_id")
    sides = days.select("upload_id", "obs_date", F.col("measures").alias("now"), F.lit(None).cast("map<string,double>").alias("before")).union(
        later.select("next_id", "obs_date", F.lit(None), "measures"))
    both = sides.groupBy("upload_id", "obs_date").agg(F.first("now", True).alias("now"), F.first("before", True).alias("before"))

    def differs(name: Column) -> Column:
        x, y = F.try_element_at("now", name), F.try_element_at("before", name)
        return x.isNull() | y.isNull() | (F.abs(x - y) > ROUNDING * F.greatest(F.lit(1.0), F.abs(x), F.abs(y)))

    corrected = F.exists(F.array_union(F.map_keys("now"), F.map_keys("before")), differs)
    counted = both.groupBy("upload_id").agg(
        F.count("now").alias("n_days"), F.count_if(F.col("before").isNull()).alias("days_added"),
        F.count_if(F.col("now").isNull()).alias("days_removed"), F.count_if(corrected).alias("days_corrected"))
    first = F.col("previous_id").isNull()
    told = order.join(counted, "upload_id", "left").select(
        "upload_id", "file_name", "previous_id", F.coalesce("n_days", F.lit(0)).alias("n_days"),
        *[F.when(first, 0).otherwise(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("days_added", "days_removed", "days_corrected")])
    status = F.when(first, "new").when(F.col("days_added") + F.col("days_removed") + F.col("days_corrected") == 0, "repeat").otherwise("changed")
    return told.select("upload_id", "file_name", "previous_id", status.alias("status"), "n_days", "days_added", "days_removed", "days_corrected")
