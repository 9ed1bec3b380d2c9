"""Weekly surveillance over case counts: unusual weeks, and the final size of weeks still being reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.calendar import week_start

# The weeks before that make up the same season of the last two years.
SEASON_WEEKS = (51, 52, 53, 103, 104, 105)
MIN_BASELINE_WEEKS = 3


def outbreak_weeks(weekly: DataFrame) -> DataFrame:
    """Weeks with more cases than the seasonal mean plus two standard deviations.

    A week without a row counts 0, and weeks before the first of the table are
    no baseline.  Each count is sent on to the six later weeks it is a baseline
    of, so one grouping does the work of six joins.  The test compares whole
    numbers: with n weeks, sum s and sum of squares q, ``n * cases - s`` must
    exceed the root of ``4 * (n * q - s * s)``.
    """
    start = weekly.agg(F.min("week_start")).first()[0]
    exact = F.col("cases").cast("decimal(18,0)")
    offsets = F.array(F.lit(0), *[F.lit(k) for k in SEASON_WEEKS])
    sent = weekly.select("entity", "week_start", exact.alias("cases"), F.explode(offsets).alias("after"))
    past = F.col("after") > 0
    sums = sent.groupBy("entity", F.date_add("week_start", F.col("after") * 7).alias("week_start")).agg(
        F.sum(F.when(~past, F.col("cases"))).alias("cases"), F.coalesce(F.sum(F.when(past, F.col("cases"))), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.when(past, F.col("cases") * F.col("cases"))), F.lit(0)).alias("q"))
    n = sum((F.date_sub("week_start", 7 * k) >= F.lit(start)).cast("int") for k in SEASON_WEEKS)
    told = sums.where("cases is not null").withColumn("n", n).where(F.col("n") >= MIN_BASELINE_WEEKS)
    told = told.withColumn("above", F.col("n") * F.col("cases") - F.col("s")).withColumn("spread", F.col("n") * F.col("q") - F.col("s") * F.col("s"))
    mean = F.col("s").cast("double") / F.col("n")
    return told.where((F.col("above") > 0) & (F.col("above") * F.col("above") > 4 * F.col("spread"))).select(
        "entity", "week_start", F.col("cases").cast("bigint").alias("cases"), mean.alias("baseline_mean"),
        (mean + 2 * F.sqrt(F.col("spread").cast("double")) / F.col("n")).alias("threshold"))


def nowcast(valid: DataFrame, as_of: str) -> DataFrame:
    """Reported, expected and final cases of each week, as seen on the Monday ``as_of``.

    The usual growth from one week of delay to the next, over all weeks old
    enough to show it, multiplies what recent weeks have reported so far.
    Lines are first reduced to one row per week and delay.
    """
    now = F.lit(as_of).cast("date")
    received = F.to_date("received_at")
    counts = (valid.where(F.col("obs_date") < now)
              .select(week_start("obs_date").alias("week_start"), (received < now).alias("known"), week_start(received).alias("arrived"))
              .select("week_start", "known", F.when(F.col("known"), F.greatest(F.lit(0), F.floor(F.datediff("arrived", "week_start") / 7)))
                      .cast("int").alias("k"))
              .groupBy("week_start", "known", "k").agg(F.count(F.lit(1)).alias("n")))
    weeks = (counts.groupBy("week_start").agg(F.sum(F.when(F.col("known"), F.col("n"))).alias("reported"), F.sum("n").alias("final_cases"))
             .where("reported is not null").withColumn("age", (F.datediff(now, "week_start") / 7).cast("int") - 1))
    grid = weeks.select("week_start", F.explode(F.sequence(F.lit(0), "age")).alias("k")).join(
        counts.where("known").select("week_start", "k", "n"), ["week_start", "k"], "left")
    so_far = Window.partitionBy("week_start").orderBy("k")
    reached = grid.select("k", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("c"),
                          F.coalesce(F.sum("n").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    growth = reached.groupBy("k").agg(F.when(F.sum("before") > 0, F.sum("c") / F.sum("before")).otherwise(1.0).alias("g"))
    # One row per week of delay: a single window suffices.
    beyond = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, -1)
    rest = growth.select(F.col("k").alias("age"), F.coalesce(F.product("g").over(beyond), F.lit(1.0)).alias("rest"))
    return weeks.join(rest, "age").select("week_start", "reported", (F.col("reported") * F.col("rest")).alias("expected"), "final_cases")
