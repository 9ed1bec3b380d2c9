"""Restartable incremental loads driven by arrival marks.

Each run takes the rows that arrived after the last committed mark and up to
its own cut-off, writes what they change, and only then commits
its mark.  A run that stops before the commit leaves no mark, so the next
attempt redoes it and overwrites the half-written version; a run whose
cut-off is not after the last mark changes nothing.  Readers always use the
version named by the last committed mark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.parsing import key_from_file_name
from epipanel.plans import notifications as nt
from epipanel.plans import weather as wt
from epipanel.sources.tables import MEASURES

#: Every so many runs a load writes its whole current tables; the runs between write only what changed.
COMPACT_EVERY = 16


@dataclass
class Mark:
    run: int
    mark: str
    #: The run whose whole table readers start from; 0 before there is one.
    base: int = 0


def last_mark(spark: SparkSession, state_dir: str) -> Mark | None:
    """The newest committed mark, or None before the first run."""
    try:
        marks = spark.read.parquet(f"{state_dir}/marks")
    except AnalysisException:
        return None
    row = marks.agg(F.max(F.struct("run", "mark", "base")).alias("m")).first()["m"]
    return None if row is None else Mark(int(row["run"]), row["mark"], row["base"])


def commit_mark(spark: SparkSession, state_dir: str, run: int, mark: str, base: int = 0) -> None:
    spark.createDataFrame([(mark, base)], "mark string, base int").write.mode("overwrite").parquet(
        f"{state_dir}/marks/run={run}")


def _arrived(df: DataFrame, col: str, after: Mark | None, cutoff: str) -> DataFrame:
    upto = F.col(col) <= F.to_timestamp_ntz(F.lit(cutoff))
    if after is None:
        return df.where(upto)
    return df.where((F.col(col) > F.to_timestamp_ntz(F.lit(after.mark))) & upto)


def _newer(after: Mark | None, cutoff: str) -> bool:
    return after is None or datetime.fromisoformat(cutoff) > datetime.fromisoformat(after.mark)


def notification_load(spark: SparkSession, lines: DataFrame, state_dir: str, cutoff: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """One run: upsert the lines received in (last mark, cutoff] into the current table.

    A run writes the latest version of each notification number among the
    lines that arrived.  Every ``compact_every`` runs, it merges all versions
    into a whole table, from which readers start.  Versions are merged by the
    same precedence as in one pass over all lines, so the table does not
    depend on where the cut-offs fall or on when tables are merged.
    """
    before = last_mark(spark, state_dir)
    if not _newer(before, cutoff):
        return current_notifications(spark, state_dir)
    run = 1 if before is None else before.run + 1
    new = nt.current_versions(_arrived(lines.select(*nt.LINE_COLUMNS), "received_at", before, cutoff))
    new.write.mode("overwrite").parquet(f"{state_dir}/changes/run={run}")
    base = 0 if before is None else before.base
    if run % compact_every == 0:
        _merged(spark, state_dir, base, run).write.mode("overwrite").parquet(f"{state_dir}/whole/run={run}")
        base = run
    commit_mark(spark, state_dir, run, cutoff, base)
    return current_notifications(spark, state_dir)


def _merged(spark: SparkSession, state_dir: str, base: int, run: int) -> DataFrame:
    """The latest versions after ``run``: those of the whole table of run ``base`` and all changes since."""
    paths = [f"{state_dir}/whole/run={base}"] * (base > 0) + [f"{state_dir}/changes/run={k}" for k in range(base + 1, run + 1)]
    return nt.current_versions(spark.read.parquet(*paths))


def current_notifications(spark: SparkSession, state_dir: str) -> DataFrame:
    m = last_mark(spark, state_dir)
    if m is None:
        raise FileNotFoundError(f"no committed load in {state_dir}")
    return _merged(spark, state_dir, m.base, m.run)


def weather_load(spark: SparkSession, files: DataFrame, readings: DataFrame, state_dir: str, cutoff: str,
                 compact_every: int = COMPACT_EVERY) -> DataFrame:
    """One run: load files uploaded in (last mark, cutoff] and refresh the municipalities they touch.

    Readings of a reloaded file replace its earlier lines.  The smoothed weather
    of every touched municipality is recomputed from all of its readings,
    including days before the new lines.  A run writes the new files' lines and
    the touched municipalities' weather; all else stays where earlier runs wrote
    it, and readers take each file and municipality from the last run that loaded
    it.  Every ``compact_every`` runs, a run without new files writes it all together.
    """
    before = last_mark(spark, state_dir)
    if not _newer(before, cutoff):
        return current_smoothed(spark, state_dir)
    run, base = (1, 1) if before is None else (before.run + 1, before.base)

    def write(table: str, rows: DataFrame, run: int) -> None:
        rows.write.mode("overwrite").parquet(f"{state_dir}/{table}/run={run}")

    new_files = _arrived(files, "uploaded_at", before, cutoff).select("file_name", key_from_file_name("file_name").alias("entity")).distinct()
    write("files", new_files, run)
    write("readings", wt.typed_readings(readings.join(new_files.select("file_name"), "file_name", "left_semi")), run)
    touched = spark.read.schema(_WEATHER_STATE["files"]).parquet(f"{state_dir}/files/run={run}").select("entity").distinct()
    lines = _last_written(spark, state_dir, "readings", "file_name", base, run).join(touched, "entity", "left_semi")
    write("smoothed", wt.smoothed(wt.daily_readings(lines)), run)
    commit_mark(spark, state_dir, run, cutoff, base)
    if run - base >= compact_every:
        write("files", _last_written(spark, state_dir, "files", "file_name", base, run), run + 1)
        write("readings", _last_written(spark, state_dir, "readings", "file_name", base, run), run + 1)
        write("smoothed", _last_written(spark, state_dir, "smoothed", "entity", base, run), run + 1)
        commit_mark(spark, state_dir, run + 1, cutoff, base=run + 1)
    return current_smoothed(spark, state_dir)


#: What weather loads keep: the files of each run, their lines, and the weather of the municipalities they touch.
_WEATHER_STATE = {
    "files": "file_name string, entity string",
    "readings": "entity string, obs_date date, file_name string, line_no int, " + ", ".join(f"{m} double" for m in MEASURES),
    "smoothed": "entity string, obs_date date, " + ", ".join(f"{m} double" for m in wt.MEAN_COLUMNS),
}


def _last_written(spark: SparkSession, state_dir: str, table: str, key: str, base: int, run: int) -> DataFrame:
    """Rows of ``table`` from the last of the runs ``base`` to ``run`` that loaded their file or municipality (``key``)."""
    def read(name: str) -> DataFrame:
        paths = [f"{state_dir}/{name}/run={k}" for k in range(base, run + 1)]
        return spark.read.schema(_WEATHER_STATE[name] + ", run int").option("basePath", f"{state_dir}/{name}").parquet(*paths)

    last = read("files").groupBy(key).agg(F.max("run").alias("run"))
    return read(table).join(last, [key, "run"], "left_semi").drop("run")


def current_smoothed(spark: SparkSession, state_dir: str) -> DataFrame:
    m = last_mark(spark, state_dir)
    if m is None:
        raise FileNotFoundError(f"no committed load in {state_dir}")
    return _last_written(spark, state_dir, "smoothed", "entity", m.base, m.run)
