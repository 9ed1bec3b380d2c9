"""Table sinks.  Every write returns the table read back, which also cuts lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Text keeps its outer spaces and line breaks, and null, empty and blank cells stay apart.
TEXT_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N",
                "escape": '"', "multiLine": True}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ";") -> DataFrame:
    r"""Write a delimited text table with a header line and read it back with the same schema.

    Null is written as ``\N``, so a text of just these two characters reads back as null.
    """
    df.write.mode("overwrite").options(sep=sep, **TEXT_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema, sep)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";") -> DataFrame:
    """Read a delimited table with a header line against a declared schema."""
    return spark.read.schema(schema).options(sep=sep, **TEXT_OPTIONS).csv(path)


def write_predictions(df: DataFrame, path: str) -> DataFrame:
    """The predictions file: comma-separated with a header, keys kept."""
    return write_csv(df, path, sep=",")
