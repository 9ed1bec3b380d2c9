"""Jobs over the notification feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.operators.joins import bounded_broadcast
from epipanel.plans import attributes as attr
from epipanel.plans import notifications as nt
from epipanel.plans import surveillance as sv
from epipanel.session import new_run_dir
from epipanel.sources.sinks import write_parquet
from epipanel.sources.tables import read_table

# Cut-off of the as-of comparison: counts as known on this instant.
AS_OF_CUTOFF = "2024-04-01 00:00:00"
# The Monday on which recent weeks are estimated.
NOWCAST_DAY = "2024-04-01"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_notifications")


def ingest_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every line; write the clean case table and the quarantine of rejected lines."""
    run = new_run_dir(spark, "ingest_notifications")
    lines = _lines(spark, tables_dir)
    write_parquet(nt.quarantine(lines), f"{run}/quarantine")
    return write_parquet(nt.clean_cases(lines), f"{run}/cases")


def quarantine_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line with its first failing reason (bad_date, then missing_municipality); written as the quarantine table."""
    run = new_run_dir(spark, "quarantine_notifications")
    return write_parquet(nt.quarantine(_lines(spark, tables_dir)), f"{run}/quarantine")


def repair_municipality_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each written municipality code is read; writes the lines with their repaired code and those whose code stays unknown."""
    run = new_run_dir(spark, "repair_municipality_codes")
    lines = write_parquet(nt.with_repaired_code(_lines(spark, tables_dir), read_table(spark, tables_dir, "municipalities")), f"{run}/lines")
    write_parquet(lines.where("not known"), f"{run}/unknown_codes")
    return lines.groupBy("id_municip", "entity", "known").agg(F.count(F.lit(1)).alias("n_lines"))


def dedupe_notification_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct delivered line (all nine columns equal, nulls equal); written as the de-duplicated line table."""
    run = new_run_dir(spark, "dedupe_notification_lines")
    return write_parquet(nt.distinct_lines(_lines(spark, tables_dir)), f"{run}/lines")


def upsert_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table: per notification number, the latest version by arrival, then file, classification and remark."""
    run = new_run_dir(spark, "upsert_notifications")
    return write_parquet(nt.current_versions(_lines(spark, tables_dir)), f"{run}/current")


def notification_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notification numbers whose classification changed between deliveries, with first and latest classification."""
    return nt.revisions(_lines(spark, tables_dir))


def file_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report per delivery file: lines, numbers, repeated lines, undated and unkeyed lines, arrival range."""
    return nt.file_summary(_lines(spark, tables_dir))


def daily_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per (municipality, day) over all files, repeats counted; written as the daily counts table."""
    run = new_run_dir(spark, "daily_case_counts")
    counts = nt.daily_counts(nt.valid_lines(_lines(spark, tables_dir)))
    return write_parquet(counts, f"{run}/daily_counts")


def case_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per (file, municipality, day): the per-file counts, with no merge of a key across files."""
    return nt.daily_counts(nt.valid_lines(_lines(spark, tables_dir)), ("source_file", "entity", "obs_date"))


def weekly_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines per municipality and Monday-starting week."""
    return nt.weekly_counts(nt.valid_lines(_lines(spark, tables_dir)))


def outbreak_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a municipality has far more cases than in the same season of the two years before."""
    run = new_run_dir(spark, "outbreak_alerts")
    return sv.outbreak_weeks(write_parquet(weekly_case_counts(spark, tables_dir), f"{run}/weekly_counts"))


def nowcast_weekly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final case counts of recent weeks, estimated from the usual reporting delay, next to the true ones."""
    return sv.nowcast(nt.valid_lines(_lines(spark, tables_dir)), NOWCAST_DAY)


def daily_counts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts as known before the cut-off, next to the final counts, to compare early counts with final ones."""
    return nt.counts_as_of(nt.valid_lines(_lines(spark, tables_dir)), AS_OF_CUTOFF)


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notification week: valid lines that arrived within seven days of their date and those that arrived later."""
    return nt.late_arrivals(nt.valid_lines(_lines(spark, tables_dir)))


def reporting_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality: exact line count and approximate p50, p90, p99 of days from notification to arrival."""
    return nt.delay_quantiles(nt.valid_lines(_lines(spark, tables_dir)))


def approx_weekly_active_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: exact valid lines and the approximate number of distinct municipalities notifying."""
    return nt.weekly_active_entities(nt.valid_lines(_lines(spark, tables_dir)))


def onset_to_notification_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per municipality: lines with an onset date, mean and greatest days from symptom onset to notification."""
    return nt.onset_delay(nt.clean_cases(_lines(spark, tables_dir)))


def top_municipalities_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten municipalities with most valid lines in each month, ties by code."""
    return nt.top_entities_by_month(nt.valid_lines(_lines(spark, tables_dir)))


def _incidence_by_state(spark: SparkSession, tables_dir: str, period) -> DataFrame:
    """Cases per state and period, and per 100,000 inhabitants of the state.

    Lines are first reduced to (entity, period) counts, so the join to the
    municipality states sees one row per key rather than one per line.
    """
    munis = read_table(spark, tables_dir, "municipalities")
    valid = nt.valid_lines(_lines(spark, tables_dir))
    per_period = valid.groupBy("entity", period("obs_date").alias("period")).agg(F.count(F.lit(1)).alias("n"))
    states = bounded_broadcast(attr.state_of_entity(munis), attr.MAX_ATTRIBUTE_ROWS)
    by_state = per_period.join(states, "entity").groupBy("uf", "period").agg(F.sum("n").alias("cases"))
    j = by_state.join(attr.state_population(munis), "uf", "left")
    rate = F.when(F.col("population").isNull() | (F.col("population") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("cases") * F.lit(100000.0) / F.col("population"))
    return j.select("uf", "period", F.col("cases").cast("bigint"), F.col("population").cast("bigint"),
                    rate.alias("incidence_per_100k"))


def monthly_incidence_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per state and month, and per 100,000 inhabitants of the state."""
    from epipanel.functions.calendar import month_start

    return _incidence_by_state(spark, tables_dir, month_start).withColumnRenamed("period", "month")


def weekly_incidence_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per state and Monday-starting week, and per 100,000 inhabitants."""
    from epipanel.functions.calendar import week_start

    return _incidence_by_state(spark, tables_dir, week_start).withColumnRenamed("period", "week_start")


def classification_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current notifications per month split by final classification."""
    return nt.classification_by_month(nt.current_versions(_lines(spark, tables_dir)))


def monthly_bulletin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cases by current classification for municipalities, states and the country; written as the bulletin table."""
    states = bounded_broadcast(attr.state_of_entity(read_table(spark, tables_dir, "municipalities")), attr.MAX_ATTRIBUTE_ROWS)
    return write_parquet(nt.monthly_bulletin(nt.current_versions(_lines(spark, tables_dir)), states),
                         f"{new_run_dir(spark, 'monthly_bulletin')}/bulletin")


# DuckDB statements stating what the jobs above return, over the raw tables
# registered as views under their own names.  Tests compare each job with its
# statement.

# Valid lines: eight-digit real yyyyMMdd date and a non-empty trimmed code.
VALID_LINES_CTE = r"""
valid AS (
  SELECT *,
         regexp_replace(id_municip, '^\s+|\s+$', '', 'g') AS entity,
         CAST(try_strptime(dt_notific, '%Y%m%d') AS DATE) AS obs_date
  FROM case_notifications
  WHERE regexp_full_match(dt_notific, '[0-9]{8}')
    AND try_strptime(dt_notific, '%Y%m%d') IS NOT NULL
    AND regexp_replace(id_municip, '^\s+|\s+$', '', 'g') <> ''
)"""

INGEST_NOTIFICATIONS_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT nu_notific, source_file, entity, obs_date,
       CASE WHEN regexp_full_match(dt_sin_pri, '[0-9]{{8}}')
            THEN CAST(try_strptime(dt_sin_pri, '%Y%m%d') AS DATE) END AS onset_date,
       cs_sexo, classi_fin, received_at
FROM valid
"""

QUARANTINE_NOTIFICATIONS_SQL = r"""
SELECT nu_notific, source_file, dt_notific, id_municip, received_at,
       CASE WHEN dt_notific IS NULL OR NOT regexp_full_match(dt_notific, '[0-9]{8}')
                 OR try_strptime(dt_notific, '%Y%m%d') IS NULL THEN 'bad_date'
            ELSE 'missing_municipality' END AS reason
FROM case_notifications
WHERE dt_notific IS NULL OR NOT regexp_full_match(dt_notific, '[0-9]{8}')
   OR try_strptime(dt_notific, '%Y%m%d') IS NULL
   OR id_municip IS NULL OR regexp_replace(id_municip, '^\s+|\s+$', '', 'g') = ''
"""

REPAIR_MUNICIPALITY_CODES_SQL = r"""
WITH coded AS (
  SELECT id_municip, regexp_replace(regexp_replace(id_municip, '^\s+|\s+$', '', 'g'), '\.0$', '') AS t
  FROM case_notifications WHERE regexp_replace(id_municip, '^\s+|\s+$', '', 'g') <> ''
),
keys AS (SELECT DISTINCT CAST(codigo_ibge // 10 AS VARCHAR) AS k FROM municipalities),
codes AS (SELECT CAST(codigo_ibge AS VARCHAR) AS code, min(CAST(codigo_ibge // 10 AS VARCHAR)) AS k FROM municipalities GROUP BY 1)
SELECT id_municip, coalesce(keys.k, codes.k, t) AS entity, coalesce(keys.k, codes.k) IS NOT NULL AS known, count(*) AS n_lines
FROM coded LEFT JOIN keys ON keys.k = t LEFT JOIN codes ON codes.code = t
GROUP BY ALL
"""

DEDUPE_NOTIFICATION_LINES_SQL = """
SELECT DISTINCT nu_notific, source_file, dt_notific, dt_sin_pri, id_municip, cs_sexo, classi_fin,
       received_at, obs
FROM case_notifications
"""

UPSERT_NOTIFICATIONS_SQL = """
SELECT nu_notific, source_file, dt_notific, dt_sin_pri, id_municip, cs_sexo, classi_fin, received_at, obs
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY nu_notific
    ORDER BY received_at DESC, source_file DESC NULLS LAST, classi_fin DESC NULLS LAST, obs DESC NULLS LAST,
             dt_notific DESC NULLS LAST, dt_sin_pri DESC NULLS LAST, id_municip DESC NULLS LAST,
             cs_sexo DESC NULLS LAST) AS rn
  FROM case_notifications)
WHERE rn = 1
"""

NOTIFICATION_REVISIONS_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY nu_notific
                               ORDER BY received_at, source_file, classi_fin NULLS FIRST) AS rn_first,
            row_number() OVER (PARTITION BY nu_notific
                               ORDER BY received_at DESC, source_file DESC, classi_fin DESC NULLS LAST) AS rn_last
  FROM case_notifications
)
SELECT nu_notific,
       max(CASE WHEN rn_first = 1 THEN classi_fin END) AS first_class,
       max(CASE WHEN rn_last = 1 THEN classi_fin END) AS last_class,
       count(*) AS n_lines, min(received_at) AS first_received, max(received_at) AS last_received
FROM ordered
GROUP BY nu_notific
HAVING count(DISTINCT classi_fin) + max(CASE WHEN classi_fin IS NULL THEN 1 ELSE 0 END) >= 2
"""

FILE_DELIVERY_SUMMARY_SQL = r"""
WITH d AS (
  SELECT source_file, count(*) AS n_distinct
  FROM (SELECT DISTINCT * FROM case_notifications) GROUP BY source_file
)
SELECT c.source_file, count(*) AS n_lines, count(DISTINCT nu_notific) AS n_numbers,
       count(*) - any_value(d.n_distinct) AS n_repeats,
       CAST(sum(CASE WHEN dt_notific IS NULL OR NOT regexp_full_match(dt_notific, '[0-9]{8}')
                     OR try_strptime(dt_notific, '%Y%m%d') IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_bad_date,
       CAST(sum(CASE WHEN id_municip IS NULL OR regexp_replace(id_municip, '^\s+|\s+$', '', 'g') = ''
                THEN 1 ELSE 0 END) AS BIGINT) AS n_no_municipality,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM case_notifications c JOIN d USING (source_file)
GROUP BY c.source_file
"""

DAILY_CASE_COUNTS_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT entity, obs_date, count(*) AS cases FROM valid GROUP BY entity, obs_date
"""

CASE_COUNTS_BY_FILE_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT source_file, entity, obs_date, count(*) AS cases FROM valid GROUP BY source_file, entity, obs_date
"""

WEEKLY_CASE_COUNTS_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT entity, CAST(obs_date - CAST(isodow(obs_date) - 1 AS INTEGER) AS DATE) AS week_start, count(*) AS cases
FROM valid GROUP BY 1, 2
"""

DAILY_COUNTS_AS_OF_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT entity, obs_date,
       CAST(sum(CASE WHEN received_at < TIMESTAMP '{AS_OF_CUTOFF}' THEN 1 ELSE 0 END) AS BIGINT) AS cases,
       count(*) AS final_cases
FROM valid GROUP BY entity, obs_date
HAVING sum(CASE WHEN received_at < TIMESTAMP '{AS_OF_CUTOFF}' THEN 1 ELSE 0 END) > 0
"""

LATE_ARRIVAL_COUNTS_SQL = f"""
WITH {VALID_LINES_CTE}
SELECT CAST(obs_date - CAST(isodow(obs_date) - 1 AS INTEGER) AS DATE) AS week_start, count(*) AS n_cases,
       CAST(sum(CASE WHEN CAST(received_at AS DATE) - obs_date <= 7 THEN 1 ELSE 0 END) AS BIGINT) AS n_within_7,
       CAST(sum(CASE WHEN CAST(received_at AS DATE) - obs_date > 7 THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM valid GROUP BY 1
"""

ONSET_TO_NOTIFICATION_DELAY_SQL = f"""
WITH {VALID_LINES_CTE}, o AS (
  SELECT entity, obs_date, CAST(try_strptime(dt_sin_pri, '%Y%m%d') AS DATE) AS onset_date
  FROM valid WHERE regexp_full_match(dt_sin_pri, '[0-9]{{8}}') AND try_strptime(dt_sin_pri, '%Y%m%d') IS NOT NULL
)
SELECT entity, count(*) AS n, avg(obs_date - onset_date) AS mean_delay,
       CAST(max(obs_date - onset_date) AS INTEGER) AS max_delay
FROM o GROUP BY entity
"""

TOP_MUNICIPALITIES_BY_MONTH_SQL = f"""
WITH {VALID_LINES_CTE}, c AS (
  SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, entity, count(*) AS cases
  FROM valid GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY cases DESC, entity) AS INTEGER) AS rank FROM c
)
SELECT month, rank, entity, cases FROM r WHERE rank <= 10
"""

MONTHLY_INCIDENCE_BY_STATE_SQL = f"""
WITH {VALID_LINES_CTE}, states AS (
  SELECT entity, uf FROM (
    SELECT CAST(CAST(floor(codigo_ibge / 10) AS BIGINT) AS VARCHAR) AS entity, uf,
           row_number() OVER (PARTITION BY floor(codigo_ibge / 10) ORDER BY codigo_ibge) AS rn
    FROM municipalities) WHERE rn = 1
), pop AS (
  SELECT uf, CAST(sum(populacao) AS BIGINT) AS population FROM municipalities GROUP BY uf
), c AS (
  SELECT s.uf, CAST(date_trunc('month', v.obs_date) AS DATE) AS month, count(*) AS cases
  FROM valid v JOIN states s USING (entity) GROUP BY 1, 2
)
SELECT c.uf, c.month, c.cases, p.population,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
            ELSE c.cases * 100000.0 / p.population END AS incidence_per_100k
FROM c LEFT JOIN pop p USING (uf)
"""


# Arrival cut-offs of the repeated incremental runs; one more run, up to the latest arrival, covers every line.
INCREMENTAL_CUTOFFS = ["2023-01-01 00:00:00", "2024-01-01 00:00:00", "2024-07-01 00:00:00"]


def incremental_notification_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed in runs by arrival time, upserting the current table; the last run covers all lines."""
    from epipanel.streaming.incremental import notification_load

    state = new_run_dir(spark, "incremental_notification_load")
    lines = _lines(spark, tables_dir)
    current = None
    latest = lines.agg(F.max("received_at").cast("string")).first()[0]
    for cutoff in [*(c for c in INCREMENTAL_CUTOFFS if latest is None or c < latest), *([latest] if latest else [])]:
        current = notification_load(spark, lines, state, cutoff)
    return current


WEEKLY_INCIDENCE_BY_STATE_SQL = MONTHLY_INCIDENCE_BY_STATE_SQL.replace(
    "CAST(date_trunc('month', v.obs_date) AS DATE) AS month",
    "CAST(v.obs_date - CAST(isodow(v.obs_date) - 1 AS INTEGER) AS DATE) AS week_start").replace(
    "SELECT c.uf, c.month,", "SELECT c.uf, c.week_start,")

CLASSIFICATION_BY_MONTH_SQL = UPSERT_NOTIFICATIONS_SQL.join(["WITH current AS (", r"""),
cur AS (
  SELECT CAST(try_strptime(dt_notific, '%Y%m%d') AS DATE) AS obs_date,
         regexp_replace(classi_fin, '^\s+|\s+$', '', 'g') AS c
  FROM current
  WHERE regexp_full_match(dt_notific, '[0-9]{8}') AND try_strptime(dt_notific, '%Y%m%d') IS NOT NULL
    AND regexp_replace(id_municip, '^\s+|\s+$', '', 'g') <> ''
)
SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS n_notifications,
       CAST(count(*) FILTER (WHERE c IN ('10', '11', '12')) AS BIGINT) AS n_confirmed,
       CAST(count(*) FILTER (WHERE c IN ('5')) AS BIGINT) AS n_discarded,
       CAST(count(*) FILTER (WHERE c IN ('8')) AS BIGINT) AS n_open,
       CAST(count(*) FILTER (WHERE c IS NULL OR c NOT IN ('10', '11', '12', '5', '8')) AS BIGINT) AS n_unclassified
FROM cur GROUP BY 1
"""])

MONTHLY_BULLETIN_SQL = f"""
WITH {VALID_LINES_CTE.replace("FROM case_notifications", f"FROM ({UPSERT_NOTIFICATIONS_SQL})")},
states AS (SELECT CAST(codigo_ibge // 10 AS VARCHAR) AS entity, arg_min(uf, codigo_ibge) AS uf FROM municipalities GROUP BY 1),
placed AS (SELECT entity, coalesce(uf, '') AS uf, CAST(date_trunc('month', obs_date) AS DATE) AS month, classi_fin FROM valid LEFT JOIN states USING (entity)),
levels AS (SELECT 'municipality' AS level, entity AS code, month, classi_fin FROM placed
           UNION ALL SELECT 'state', uf, month, classi_fin FROM placed
           UNION ALL SELECT 'country', '', month, classi_fin FROM placed),
told AS (SELECT level, code, month, count(*) AS cases, count(*) FILTER (classi_fin IN ('10', '11', '12')) AS confirmed,
                count(*) FILTER (classi_fin = '5') AS discarded, count(*) FILTER (classi_fin IS NULL OR classi_fin NOT IN ('10', '11', '12', '5')) AS pending
         FROM levels GROUP BY ALL)
SELECT t.*, coalesce(b.cases, 0) AS year_before
FROM told t LEFT JOIN told b ON b.level = t.level AND b.code = t.code AND b.month = t.month - INTERVAL 1 YEAR
"""
