"""Whitening of embedding vectors from a covariance over distinct vectors.

Entries become whole numbers, so equal vectors group exactly and sums are
exact.  Each distinct vector counts once, or as often as it occurs.  Tasks
multiply centred blocks of vectors, and Spark adds up the products, so the
driver sees one number for each pair of dimensions, however many vectors
there are.  Each distinct vector is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.session import new_run_dir


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, column: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``part(matrix, weights)`` returns for a block of them."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(column)), batch.column("weight").to_numpy()).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"part": pa.ListArray.from_arrays(pa.array([0, len(total)], pa.int32()), pa.array(total))})

    rows = (vectors.select(column, "weight").mapInArrow(partial, f"part array<{kind}>").select(F.posexplode("part"))
            .groupBy("pos").agg(F.sum("col").alias("total")).toPandas().sort_values("pos"))
    return rows["total"].to_numpy(np.int64 if kind == "long" else np.float64)


def _covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Centred before it is multiplied, with divisor ``n``."""
    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        # In whole numbers the difference is exact before it is divided.
        away = (x * n - sums) / n if x.dtype == np.int64 else x - sums / n
        return away.T @ (away * weight[:, None])
    return _total(vectors, column, product, "double").reshape(len(sums), -1) / n


def whiten(rows: DataFrame, run_dir: str, vector_col: str = "embedding", components: int = 16, scale: int = 64, offset: int = 1_000_000,
           count_copies: bool = False, hot: int = 1000) -> DataFrame:
    """Whitened coordinates of every vector on the ``components`` directions of greatest variance.

    Each entry c counts as floor(``scale`` * c) + ``offset``.  Rows are left out
    whose vector is null or empty, holds a null, a non-finite or a huge entry
    (2**40 or more), or is shorter than the longest.  The covariance is over
    each distinct vector once, or with ``count_copies`` as often as it occurs.

    Returns all columns of ``rows`` as the struct ``row``, with ``component``
    (from 1), ``n`` (vectors that count), ``deviation`` (decimal, the exact
    sum of (n*x - S)^2 over the dimensions, S being the sums), ``whitened``
    (null where a component has no variance), ``explained`` and
    ``identity_error``: how far the covariance of the whitened vectors is from
    the identity.  At most ``hot`` vectors, each with more than one in ``hot``
    of all rows, join by broadcast; others are too rare to burden a task.
    """
    spark = rows.sparkSession
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float(1 << 40), F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)
    held = rows.select(F.struct("*").alias("row"), F.when(sound, whole).alias("x")).where("size(x) > 0")
    length = held.agg(F.max(F.size("x"))).first()[0] or 0
    held = held.where(F.size("x") == length)
    counted = held.groupBy("x").agg(F.count("*").alias("copies"))
    counted.withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")).write.parquet(f"{run_dir}/distinct")
    distinct = spark.read.parquet(f"{run_dir}/distinct")
    n, total = (int(x or 0) for x in distinct.agg(F.sum("weight"), F.sum("copies")).first())

    sums = _total(distinct, "x", lambda x, weight: weight @ x, "long") if n else np.zeros(0, np.int64)
    covariance = _covariance(distinct, "x", n, sums) if n else np.zeros((0, 0))
    trace = float(np.trace(covariance))
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = spread[::-1][:components], axes[:, ::-1][:, :components]
    real = spread > 1e-12 * max(trace, 1e-300)
    weights = np.where(real, axes / np.sqrt(np.where(real, spread, 1)), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = ((_matrix(batch.column("x")) * n - sums) / n) @ weights
                at = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
                yield pa.record_batch({"x": batch.column("x"), "copies": batch.column("copies"), "weight": batch.column("weight"),
                                       "whitened": pa.ListArray.from_arrays(at, pa.array(found.ravel()))})

    distinct.mapInArrow(project, "x array<long>, copies long, weight long, whitened array<double>").write.parquet(f"{run_dir}/whitened")
    whitened = spark.read.parquet(f"{run_dir}/whitened")
    error = None
    if real.any():
        kept = whitened.withColumn("whitened", F.slice("whitened", 1, int(real.sum())))
        mean = _total(kept, "whitened", lambda x, weight: weight @ x, "double")
        error = float(np.abs(_covariance(kept, "whitened", n, mean) - np.eye(len(mean))).max())

    wide = "decimal(38,0)"
    away = F.zip_with("x", F.lit([int(s) for s in sums]).cast("array<long>"), lambda x, s: x.cast(wide) * F.lit(n) - s)
    deviation = F.aggregate(away, F.lit(0).cast(wide), lambda total, d: (total + (d * d).cast(wide)).cast(wide))
    values = whitened.withColumn("deviation", deviation)
    # A vector with more than 1 / hot of all rows: there are fewer than ``hot`` of these.
    often = F.col("copies") * hot > total
    common, rare = values.where(often).drop("copies", "weight"), values.where(~often).drop("copies", "weight")
    joined = held.join(F.broadcast(common), "x").union(
        held.join(F.broadcast(common.select("x")), "x", "left_anti").join(rare, "x"))
    shares = F.lit([float(e / trace) if trace else 0.0 for e in spread]).cast("array<double>")
    return (joined.select("row", "deviation", F.posexplode("whitened").alias("k", "whitened"))
            .select("row", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"), shares[F.col("k")].alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 directions of greatest variance, with unit variance on each."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(rows, new_run_dir(spark, "whitened_embeddings")).select(
        "row.vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", "explained", "identity_error")
