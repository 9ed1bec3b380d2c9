"""Approximate queries against brute-force exact answers computed in DuckDB."""

import math

from epipanel.jobs import notifications as notification_jobs
from tests.compare import duck_rows

EXACT_DELAYS_SQL = f"""
WITH {notification_jobs.VALID_LINES_CTE}
SELECT entity, list(delay ORDER BY delay) AS delays
FROM (SELECT entity, CAST(CAST(received_at AS DATE) - obs_date AS INTEGER) AS delay FROM valid)
GROUP BY entity
"""

EXACT_WEEKLY_SQL = f"""
WITH {notification_jobs.VALID_LINES_CTE}
SELECT CAST(obs_date - CAST(isodow(obs_date) - 1 AS INTEGER) AS DATE) AS week_start, count(*) AS n_lines,
       count(DISTINCT entity) AS n_entities
FROM valid GROUP BY 1
"""


def test_delay_quantiles_within_rank_error(spark, sf_odd):
    got = {r["entity"]: r for r in notification_jobs.reporting_delay_quantiles(spark, sf_odd).collect()}
    _, exact = duck_rows(sf_odd, EXACT_DELAYS_SQL)
    assert len(got) == len(exact)
    for entity, delays in exact:
        row = got[entity]
        n = len(delays)
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == row[col]]
            assert ranks, (entity, col, row[col])
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (entity, col)


def test_weekly_distinct_within_five_percent(spark, sf_odd):
    got = {r["week_start"]: r for r in notification_jobs.approx_weekly_active_municipalities(spark, sf_odd).collect()}
    _, exact = duck_rows(sf_odd, EXACT_WEEKLY_SQL)
    assert len(got) == len(exact)
    for week, n_lines, n_entities in exact:
        assert got[week]["n_lines"] == n_lines
        assert abs(got[week]["n_municipalities"] - n_entities) <= 0.05 * n_entities
