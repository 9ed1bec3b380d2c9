"""Forecast requests scored continuously as they arrive.

Requests stream in as Parquet files; the uploaded readings, the attribute
table and the model bundle are static.  Each micro-batch is scored with the
batch plan and written to its own ``batch_id`` folder, overwritten when a
batch is replayed, so after a stop and restart no request is lost or
scored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epipanel.jobs.requests import score
from epipanel.plans.model import Bundle
from epipanel.sources.tables import SCHEMAS


def read_requests(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["forecast_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_available(spark: SparkSession, landing_dir: str, readings: DataFrame, attributes: DataFrame,
                  bundle: Bundle, out_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Score every request file present now, then stop (restartable from the checkpoint)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        uploaded = readings.join(batch.select("request_id"), "request_id", "left_semi")
        score(batch, uploaded, attributes, bundle).write.mode("overwrite").parquet(
            f"{out_dir}/forecasts/batch_id={batch_id}")

    q = (read_requests(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def forecasts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/forecasts").drop("batch_id")
