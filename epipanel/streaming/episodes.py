"""Episodes of continuing transmission, kept from the notification feed read as a stream.

An episode is a longest run of a municipality's case days in which each day is
at most ``GAP_DAYS`` after the one before.  A line counts if it arrives at most
``LATE_DAYS`` after its date; later ones go to a list and change no episode.

The feed must come in the order of ``received_at``.  Then no line can reach days
before the last arrival by more than ``LATE_DAYS``, which bounds what is kept:
an open episode keeps its recent days one by one and all earlier ones as one
piece, and an episode that no later line can reach is written out and forgotten.

Each micro-batch writes what it keeps and what it closes into its own
``batch_id`` folder, from the folder of the batch before.  A batch that is replayed
after a failure overwrites its folder with the same rows.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.plans import notifications as nt
from epipanel.streaming.daily_counts import read_feed

GAP_DAYS = 14
LATE_DAYS = 30

PIECES = "entity string, first_day date, last_day date, n_days bigint, cases bigint, arrived date"


def joined_pieces(pieces: DataFrame, arrived: date) -> DataFrame:
    """Join pieces of episodes as far as lines arriving on ``arrived`` or later can't change them.

    ``pieces`` are case days and runs of them.  Adds ``open``: whether the episode of a piece can still grow.
    """
    days = pieces.groupBy("entity", "first_day", "last_day").agg(F.max("n_days").alias("n_days"), F.sum("cases").alias("cases"))
    order = Window.partitionBy("entity").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("first_day", reached) > GAP_DAYS, F.lit(True)).cast("int")
    numbered = days.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(order))
    settled = arrived - timedelta(LATE_DAYS)
    last = F.max("last_day").over(Window.partitionBy("entity", "episode"))
    marked = numbered.withColumn("open", last >= F.lit(settled - timedelta(GAP_DAYS)))
    alone = F.when(F.col("open") & (F.col("last_day") >= F.lit(settled)), F.col("first_day"))
    return (marked.groupBy("entity", "episode", "open", alone.alias("alone"))
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("n_days").alias("n_days"), F.sum("cases").alias("cases"))
            .select("entity", "first_day", "last_day", "n_days", "cases", F.lit(arrived).alias("arrived"), "open"))


def _write_pieces(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = batch.groupBy("entity", "obs_date").agg(F.count(F.lit(1)).alias("cases"), F.max(F.to_date("received_at")).alias("arrived"))
        new = f"{out_dir}/case_days/batch_id={batch_id}"
        days.select("entity", F.col("obs_date").alias("first_day"), F.col("obs_date").alias("last_day"), F.lit(1).cast("long").alias("n_days"),
                    "cases", "arrived").write.mode("overwrite").parquet(new)
        pieces = spark.read.schema(PIECES).parquet(new)
        if batch_id:
            before = spark.read.schema(PIECES + ", open boolean").parquet(f"{out_dir}/pieces/batch_id={batch_id - 1}")
            pieces = pieces.union(before.where("open").drop("open"))
        # Without any piece there is nothing to close, and any date will do.
        arrived = pieces.agg(F.max("arrived")).first()[0] or date(1970, 1, 1)
        joined_pieces(pieces, arrived).write.mode("overwrite").partitionBy("open").parquet(f"{out_dir}/pieces/batch_id={batch_id}")
    return write


def run_available(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> None:
    """Take in every delivery file present now, then stop; the next call goes on from ``checkpoint_dir``."""
    valid = nt.valid_lines(read_feed(spark, landing_dir))
    late = F.datediff(F.to_date("received_at"), "obs_date") > LATE_DAYS
    kept = (valid.where(~late).select("entity", "obs_date", "received_at").writeStream.foreachBatch(_write_pieces(out_dir))
            .option("checkpointLocation", f"{checkpoint_dir}/episodes").trigger(availableNow=True).start())
    listed = (valid.where(late).writeStream.format("parquet").option("path", f"{out_dir}/late_lines")
              .option("checkpointLocation", f"{checkpoint_dir}/late_lines").trigger(availableNow=True).start())
    for query in (kept, listed):
        query.awaitTermination()


def episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All episodes so far: first and last case day, number of case days and cases."""
    pieces = spark.read.schema(PIECES + ", batch_id int, open boolean").parquet(f"{out_dir}/pieces")
    last = pieces.agg(F.max("batch_id")).first()[0]
    growing = joined_pieces(pieces.where(F.col("open") & (F.col("batch_id") == F.lit(last))), date.max)
    columns = ["entity", "first_day", "last_day", "n_days", "cases"]
    return pieces.where("not open").select(columns).union(growing.select(columns))


def late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid lines that arrived too late to count."""
    return spark.read.parquet(f"{out_dir}/late_lines")
