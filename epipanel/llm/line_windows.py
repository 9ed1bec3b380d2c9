"""Removal of repeated runs of lines across a corpus, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.expressions import has_word, let, lines


def remove_repeated_lines(docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line covered by ``window`` consecutive lines that occurred before.

    Windows overlap and are compared on the whole lines.  The first occurrence,
    by id and then by position, stays; of later ones, in other documents or the
    same one, all covered lines go.  Windows without any word don't count.
    Returns the input's columns with the text replaced, and ``n_lines`` and
    ``n_removed_lines`` (replacing columns of those names).  Null texts stay null
    and have no lines.  A null id comes first.  Rows equal in id and text are
    one document and all keep the same lines.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("key"))
    split = keyed.select("id", "key", lines(F.col("text")).alias("lines"))
    starts = F.when(F.size("lines") >= window, F.sequence(F.lit(1), F.size("lines") - window + 1)).otherwise(F.array().cast("array<int>"))
    spans = split.select("id", "key", let(F.col("lines"), lambda all_lines: F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.slice(all_lines, i, window).alias("lines")))).alias("spans"))
    found = (spans.select("id", "key", F.inline(F.filter("spans", lambda s: F.exists(s["lines"], has_word))))
             .select(F.xxhash64("lines").alias("h1"), F.hash("lines").alias("h2"), F.struct("id", "key", "at").alias("place")))
    first = found.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    later = found.join(first.select("h1", "h2", "first"), ["h1", "h2"]).where("place > first")
    gone = later.groupBy("place.id", "place.key").agg(F.sort_array(F.collect_set("place.at")).alias("gone"))

    joined = keyed.join(gone.select(F.col("id").alias("gone_id"), F.col("key").alias("gone_key"), "gone"),
                        F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("gone_key")), "left")
    # What is left lies between the end of one removed window and the start of the next.
    kept = let(F.struct(lines(F.col("text")).alias("lines"), F.concat(F.array(F.lit(1 - window)), "gone").alias("from"),
                        F.concat("gone", F.array(F.size(lines(F.col("text"))) + 1)).alias("to")),
               lambda x: F.flatten(F.zip_with(x["from"], x["to"], lambda a, b: F.slice(x["lines"], a + window, F.greatest(b - a - window, F.lit(0))))))
    counted = joined.select("row", "text", "gone", F.when(F.col("gone").isNotNull(), kept).alias("kept"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(lines(F.col("text"))))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    return counted.select(
        *[F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in rest],
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the three-line runs that occurred before it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
