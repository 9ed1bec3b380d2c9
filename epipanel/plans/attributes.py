"""Municipality attributes: join key, indicator coercion and profiles.

The join key drops the check digit of the 7-digit code.  Indicators are
coerced the lenient way the forecasting job reads them: the first number in
the text (names become 0 and stay as features), and every null, NaN or
infinite value becomes 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.parsing import FIRST_NUMBER_PATTERN, drop_check_digit, extract_number, zero_non_finite

NUMERIC_INDICATORS = ["populacao", "ips_geral", "leitos_por_mil"]
TEXT_INDICATORS = ["saneamento_pct", "mortalidade_infantil", "nome", "uf"]
# Indicator columns in the order they appear in the panel and the features.
INDICATORS = ["populacao", "ips_geral", "saneamento_pct", "leitos_por_mil", "mortalidade_infantil", "nome", "uf"]

# Upper bound on distinct municipality keys for broadcasting the cleaned table.
MAX_ATTRIBUTE_ROWS = 200_000


def clean_attributes(municipalities: DataFrame) -> DataFrame:
    """One row per attribute row: entity key and seven finite indicators."""
    exprs = []
    for c in INDICATORS:
        raw = F.col(c).cast("double") if c in NUMERIC_INDICATORS else extract_number(c)
        exprs.append(zero_non_finite(raw).alias(c))
    return municipalities.select(drop_check_digit("codigo_ibge").alias("entity"), *exprs)


def attributes_by_entity(municipalities: DataFrame) -> DataFrame:
    """One row per entity: the attribute row with the smallest code when several share a key."""
    exprs = []
    for c in INDICATORS:
        raw = F.col(c).cast("double") if c in NUMERIC_INDICATORS else extract_number(c)
        exprs.append(zero_non_finite(raw).alias(c))
    keyed = municipalities.select(drop_check_digit("codigo_ibge").alias("entity"), "codigo_ibge", *exprs)
    best = keyed.groupBy("entity").agg(F.min(F.struct("codigo_ibge", *INDICATORS)).alias("b"))
    return best.select("entity", *[F.col(f"b.{c}").alias(c) for c in INDICATORS])


def indicator_profile(municipalities: DataFrame, columns=tuple(TEXT_INDICATORS)) -> DataFrame:
    """Per text indicator: rows, nulls, values holding a number, values turned into 0."""
    stacked = None
    for c in columns:
        part = municipalities.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    parsed = F.replace(F.col("v"), F.lit(","), F.lit(".")).rlike(FIRST_NUMBER_PATTERN)
    g = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("v").isNull().cast("bigint")).alias("n_null"),
        F.sum(F.coalesce(parsed, F.lit(False)).cast("bigint")).alias("n_parsed"),
    )
    return g.select("column_name", "n_rows", "n_null", "n_parsed", (F.col("n_rows") - F.col("n_parsed")).alias("n_zeroed"))


def state_of_entity(municipalities: DataFrame) -> DataFrame:
    """entity -> uf, taken from the smallest code sharing the key."""
    keyed = municipalities.select(drop_check_digit("codigo_ibge").alias("entity"), "codigo_ibge", "uf")
    return keyed.groupBy("entity").agg(F.min(F.struct("codigo_ibge", "uf")).alias("b")).select("entity", F.col("b.uf").alias("uf"))


def state_population(municipalities: DataFrame) -> DataFrame:
    return municipalities.groupBy("uf").agg(F.sum("populacao").alias("population"))
