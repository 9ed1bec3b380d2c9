"""Notification lines: validation, cleaning, de-duplication, versions and counts.

A line is valid when its notification date is a real ``yyyyMMdd`` date and
its municipality code is non-empty after trimming.  The entity key is the
trimmed code text, otherwise unchanged.  Counts follow the forecasting job:
repeated lines and re-sends are each counted.

Every count here is a grouped aggregate with a map-side partial step, so a
municipality holding a large share of all lines only sends one partial row
per (key, partition) through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.calendar import month_start, week_start
from epipanel.functions.parsing import drop_check_digit, parse_compact_date, strip_space
from epipanel.operators.joins import bounded_broadcast
from epipanel.operators.latest import latest_per_key
from epipanel.plans.attributes import MAX_ATTRIBUTE_ROWS

LINE_COLUMNS = ["nu_notific", "source_file", "dt_notific", "dt_sin_pri", "id_municip",
                "cs_sexo", "classi_fin", "received_at", "obs"]

# Quarantine reasons, in the order they are checked.
BAD_DATE = "bad_date"
MISSING_MUNICIPALITY = "missing_municipality"

# Final classification codes of a notification: confirmed kinds, discarded, still open.
CONFIRMED_CODES = ["10", "11", "12"]
DISCARDED_CODES = ["5"]
OPEN_CODES = ["8"]

# Precedence of versions of one notification number, highest first.
VERSION_PRECEDENCE = ["received_at", "source_file", "classi_fin", "obs"]


def with_validation(lines: DataFrame) -> DataFrame:
    """Add entity, obs_date and the first failing check (reason, null when valid)."""
    entity = strip_space("id_municip")
    obs_date = parse_compact_date("dt_notific")
    reason = (F.when(obs_date.isNull(), F.lit(BAD_DATE))
              .when(entity.isNull() | (entity == ""), F.lit(MISSING_MUNICIPALITY)))
    return lines.select("*", entity.alias("entity"), obs_date.alias("obs_date"), reason.alias("reason"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with entity and obs_date; repeats and re-sends stay."""
    return with_validation(lines).where(F.col("reason").isNull()).drop("reason")


def clean_cases(lines: DataFrame) -> DataFrame:
    """The clean case table: one row per valid line."""
    v = valid_lines(lines)
    return v.select("nu_notific", "source_file", "entity", "obs_date",
                    parse_compact_date("dt_sin_pri").alias("onset_date"),
                    "cs_sexo", "classi_fin", "received_at")


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected line with its first failing reason (repeats each give a row)."""
    checked = with_validation(lines).where(F.col("reason").isNotNull())
    return checked.select("nu_notific", "source_file", "dt_notific", "id_municip", "received_at", "reason")


def with_repaired_code(lines: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Lines that carry a municipality code, with the key it means as ``entity`` and whether that key is ``known``.

    Spaces around a code and one trailing ``.0`` don't matter, and a code with its
    check digit stands for its municipality.  A text that is a key already keeps
    that meaning, even if it also reads as a longer code.  Other texts stay as they are.
    """
    key = drop_check_digit("codigo_ibge")
    readings = F.explode(F.array(F.struct(key.alias("text"), F.lit(0).alias("place"), key.alias("key")),
                                 F.struct(F.col("codigo_ibge").cast("string").alias("text"), F.lit(1).alias("place"), key.alias("key"))))
    keys = municipalities.select(readings.alias("r")).groupBy("r.text").agg(F.min(F.struct("r.place", "r.key"))["key"].alias("key"))
    coded = lines.where(strip_space("id_municip") != "").withColumn("text", F.regexp_replace(strip_space("id_municip"), r"\.0\z", ""))
    return coded.join(bounded_broadcast(keys, 2 * MAX_ATTRIBUTE_ROWS), "text", "left").select(
        *[coded[c] for c in lines.columns], F.coalesce("key", "text").alias("entity"), F.col("key").isNotNull().alias("known"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per set of lines equal in every column (nulls equal)."""
    return lines.select(*LINE_COLUMNS).dropDuplicates()


def current_versions(lines: DataFrame) -> DataFrame:
    """The latest version of each notification number, all nine columns unchanged."""
    return latest_per_key(lines.select(*LINE_COLUMNS), "nu_notific", VERSION_PRECEDENCE)


def revisions(lines: DataFrame) -> DataFrame:
    """Notifications whose classification differs between deliveries.

    Ordered by received_at, source_file, classi_fin (null first); the first and
    last classifications come from min/max of that order, so the whole group
    is never gathered into one task.  Null counts as a classification value.
    """
    order = F.struct("received_at", "source_file", "classi_fin")
    g = lines.groupBy("nu_notific").agg(
        F.min(F.struct(order.alias("o"), F.col("classi_fin").alias("c"))).alias("first"),
        F.max(F.struct(order.alias("o"), F.col("classi_fin").alias("c"))).alias("last"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min("classi_fin").alias("least"),
        F.max("classi_fin").alias("greatest"),
        F.count("classi_fin").alias("n_given"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return (g.where((F.col("least") != F.col("greatest")) | F.col("n_given").between(1, F.col("n_lines") - 1))
             .select("nu_notific", F.col("first.c").alias("first_class"), F.col("last.c").alias("last_class"),
                     "n_lines", "first_received", "last_received"))


def file_summary(lines: DataFrame) -> DataFrame:
    """Quality report per delivery file.

    Repeats are counted as lines minus distinct lines; the distinct count
    comes from a first aggregate over all columns (with a map-side combine),
    so no file's lines are collected into one group.
    """
    checked = with_validation(lines)
    flags = checked.select(
        *LINE_COLUMNS,
        F.col("obs_date").isNull().cast("int").alias("bad_date"),
        (F.col("entity").isNull() | (F.col("entity") == "")).cast("int").alias("no_municipality"),
    )
    per_line = flags.groupBy(*LINE_COLUMNS, "bad_date", "no_municipality").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("source_file").agg(
        F.sum("copies").alias("n_lines"),
        F.count_distinct("nu_notific").alias("n_numbers"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.sum(F.col("bad_date") * F.col("copies")).alias("n_bad_date"),
        F.sum(F.col("no_municipality") * F.col("copies")).alias("n_no_municipality"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).select("source_file", *[F.col(c).cast("bigint") for c in
                              ["n_lines", "n_numbers", "n_repeats", "n_bad_date", "n_no_municipality"]],
             "first_received", "last_received")


def daily_counts(valid: DataFrame, keys: tuple[str, ...] = ("entity", "obs_date")) -> DataFrame:
    """Row count per key (partial + final hash aggregate)."""
    return valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("cases"))


def counts_as_of(valid: DataFrame, cutoff: str) -> DataFrame:
    """Counts known before ``cutoff`` next to the final counts, in one pass."""
    known = (F.col("received_at") < F.to_timestamp_ntz(F.lit(cutoff))).cast("bigint")
    g = valid.groupBy("entity", "obs_date").agg(F.sum(known).alias("cases"),
                                                F.count(F.lit(1)).alias("final_cases"))
    return g.where(F.col("cases") > 0)


def weekly_counts(valid: DataFrame) -> DataFrame:
    return (valid.select("entity", week_start("obs_date").alias("week_start"))
                 .groupBy("entity", "week_start").agg(F.count(F.lit(1)).alias("cases")))


def reporting_delay(valid: DataFrame) -> DataFrame:
    """Days from the notification date to the arrival date."""
    return valid.withColumn("delay", F.datediff(F.to_date("received_at"), F.col("obs_date")))


def late_arrivals(valid: DataFrame, within_days: int = 7) -> DataFrame:
    d = reporting_delay(valid).select(week_start("obs_date").alias("week_start"), "delay")
    g = d.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_cases"),
                                    F.sum((F.col("delay") <= within_days).cast("bigint")).alias("n_within_7"))
    return g.select("week_start", "n_cases", "n_within_7", (F.col("n_cases") - F.col("n_within_7")).alias("n_late"))


def delay_quantiles(valid: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the reporting delay per entity.

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot
    entity is summarised map-side; its rank error is at most n / accuracy,
    a tenth of the 1 % allowed, while each sketch stays small.
    """
    d = reporting_delay(valid)
    g = d.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("entity", "n", *[F.col("q")[i].cast("int").alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])])


def weekly_active_entities(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and approximate distinct municipalities per week (HyperLogLog++)."""
    w = valid.select(week_start("obs_date").alias("week_start"), "entity")
    return w.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_lines"),
                                       F.approx_count_distinct("entity", rsd).alias("n_municipalities"))


def onset_delay(clean: DataFrame) -> DataFrame:
    d = clean.where(F.col("onset_date").isNotNull()).select(
        "entity", F.datediff("obs_date", "onset_date").alias("delay"))
    return d.groupBy("entity").agg(F.count(F.lit(1)).alias("n"), F.avg("delay").alias("mean_delay"),
                                   F.max("delay").alias("max_delay"))


def top_entities_by_month(valid: DataFrame, k: int = 10) -> DataFrame:
    """The k entities with most lines in each month.

    The ranking window runs over the (month, entity) counts, at most one
    row per municipality per month, never over the lines.
    """
    m = valid.select(month_start("obs_date").alias("month"), "entity")
    counts = m.groupBy("month", "entity").agg(F.count(F.lit(1)).alias("cases"))
    w = Window.partitionBy("month").orderBy(F.col("cases").desc(), F.col("entity").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "entity", "cases")


def monthly_bulletin(current: DataFrame, states: DataFrame) -> DataFrame:
    """Current notifications per month for every municipality, every state and the country, next to the year before.

    ``states`` has one row per entity with its ``uf``.  Lines are first counted
    per municipality and month; all three levels come from one pass over these
    counts, so they add up to each other.
    """
    kind = F.coalesce("classi_fin", F.lit(""))
    kinds = {"cases": F.lit(True), "confirmed": kind.isin(CONFIRMED_CODES), "discarded": kind.isin(DISCARDED_CODES)}
    valid = valid_lines(current).select("entity", month_start("obs_date").alias("month"), "classi_fin")
    counts = valid.groupBy("entity", "month").agg(*[F.count_if(test).alias(name) for name, test in kinds.items()])
    placed = counts.join(states, "entity", "left").select("entity", F.coalesce("uf", F.lit("")).alias("uf"), "month", *kinds)
    month = F.col("month")
    levels = placed.groupingSets([[month, "entity"], [month, "uf"], [month]], month, "entity", "uf").agg(
        F.grouping("entity").alias("no_entity"), F.grouping("uf").alias("no_uf"), *[F.sum(c).alias(c) for c in kinds])
    level = F.when(F.col("no_entity") == 0, "municipality").when(F.col("no_uf") == 0, "state").otherwise("country")
    told = levels.select(level.alias("level"), F.coalesce("entity", "uf", F.lit("")).alias("code"), "month", *kinds,
                         (F.col("cases") - F.col("confirmed") - F.col("discarded")).alias("pending"))
    number = F.year("month") * 12 + F.month("month")
    before = Window.partitionBy("level", "code").orderBy(number).rangeBetween(-12, -12)
    return told.withColumn("year_before", F.coalesce(F.sum("cases").over(before), F.lit(0)))


def classification_by_month(current: DataFrame) -> DataFrame:
    """Current versions of valid notifications per notification month, by final classification.

    Counting the latest version of each number (not every delivered line)
    gives the confirmed, discarded and open totals as they stand now.
    """
    v = valid_lines(current).select(month_start("obs_date").alias("month"), strip_space("classi_fin").alias("c"))
    return v.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_notifications"),
        F.sum(F.col("c").isin(CONFIRMED_CODES).cast("bigint")).alias("n_confirmed"),
        F.sum(F.col("c").isin(DISCARDED_CODES).cast("bigint")).alias("n_discarded"),
        F.sum(F.col("c").isin(OPEN_CODES).cast("bigint")).alias("n_open"),
    ).select("month", "n_notifications", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ["n_confirmed", "n_discarded", "n_open"]],
             (F.col("n_notifications") - F.coalesce("n_confirmed", F.lit(0)) - F.coalesce("n_discarded", F.lit(0))
              - F.coalesce("n_open", F.lit(0))).cast("bigint").alias("n_unclassified"))
