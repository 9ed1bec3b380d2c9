"""Daily case counts maintained from the notification feed read as a stream.

The valid lines of each micro-batch update a stateful count per
(entity, day).  No watermark is set: a line hundreds of days late still
updates its own day, and the state holds one entry per municipality-day,
which grows with the calendar and the registry, not with the lines.  Each
micro-batch writes the keys it updated into its own ``batch_id`` folder,
overwriting that folder if the batch is replayed after a failure, so the
output is exactly-once.  The current table is the newest update per key.
Invalid lines go to a quarantine table through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epipanel.plans import notifications as nt
from epipanel.sources.tables import SCHEMAS


def read_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The notification feed as a stream of Parquet delivery files."""
    reader = spark.readStream.schema(SCHEMAS["case_notifications"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
    return write


def start(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint_dir: str,
          available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the count query and the quarantine query; both resume from ``checkpoint_dir``."""
    checked = nt.with_validation(feed)
    counts = (checked.where(F.col("reason").isNull())
                     .groupBy("entity", "obs_date").agg(F.count(F.lit(1)).alias("cases")))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "nu_notific", "source_file", "dt_notific", "id_municip", "received_at", "reason")

    def trig(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")

    q1 = trig(counts.writeStream.outputMode("update").foreachBatch(_write_updates(out_dir))
              .option("checkpointLocation", f"{checkpoint_dir}/counts")).start()
    q2 = trig(rejected.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
              .option("checkpointLocation", f"{checkpoint_dir}/quarantine")).start()
    return [q1, q2]


def run_available(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every delivery file present now, then stop (restartable from the checkpoint)."""
    for q in start(spark, read_feed(spark, landing_dir, max_files_per_trigger), out_dir, checkpoint_dir):
        q.awaitTermination()


def _latest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("entity", "obs_date").agg(F.max(F.struct("batch_id", "cases")).alias("b"))
    return best.select("entity", "obs_date", F.col("b.batch_id").alias("batch_id"), F.col("b.cases").alias("cases"))


def _snapshot(spark: SparkSession, out_dir: str) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot and the last micro-batch it covers (-1 when none)."""
    try:
        snaps = spark.read.parquet(f"{out_dir}/snapshots")
    except AnalysisException:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return spark.read.parquet(f"{out_dir}/snapshots/upto={upto}"), int(upto)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts table: for each key, the value written by the newest micro-batch.

    Reads the newest snapshot (if any) and only the updates written after it.
    """
    snap, upto = _snapshot(spark, out_dir)
    updates = spark.read.parquet(f"{out_dir}/updates").where(F.col("batch_id") > upto)
    rows = updates if snap is None else snap.select("entity", "obs_date", "batch_id", "cases").unionByName(updates)
    return _latest(rows).select("entity", "obs_date", "cases")


def compact(spark: SparkSession, out_dir: str) -> int:
    """Write a snapshot of the current counts covering every micro-batch written so far.

    Readers then skip the update folders the snapshot covers.  A snapshot
    is only ever added, named by the last batch it covers, so a compaction
    that stops half-way leaves the previous snapshot in force.
    """
    snap, upto = _snapshot(spark, out_dir)
    updates = spark.read.parquet(f"{out_dir}/updates").where(F.col("batch_id") > upto)
    last = updates.agg(F.max("batch_id")).first()[0]
    if last is None:
        return upto
    rows = updates if snap is None else snap.select("entity", "obs_date", "batch_id", "cases").unionByName(updates)
    _latest(rows.where(F.col("batch_id") <= last)).write.mode("overwrite").parquet(
        f"{out_dir}/snapshots/upto={last}")
    return int(last)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")
