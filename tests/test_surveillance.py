import datetime as dt
import math

from epipanel.plans import surveillance as sv

MONDAY = dt.date(2022, 1, 3)


def week(k):
    return MONDAY + dt.timedelta(weeks=k)


def test_outbreak_weeks(spark):
    counts = {("a", 0): 1, ("a", 1): 3, ("a", 2): 5, ("a", 53): 7, ("b", 60): 1, ("b", 10): 1, ("c", 20): 4, ("c", 21): 4, ("c", 22): 4,
              ("c", 73): 4, ("c", 74): 5, ("d", 5): 3}
    got = sv.outbreak_weeks(spark.createDataFrame([(e, week(k), n) for (e, k), n in counts.items()], "entity string, week_start date, cases long"))
    want = {}
    for (e, k), n in counts.items():
        base = [counts.get((e, k - o), 0) for o in sv.SEASON_WEEKS if k >= o]
        if len(base) >= 3:
            mean = sum(base) / len(base)
            limit = mean + 2 * math.sqrt(sum((x - mean) ** 2 for x in base) / len(base))
            if n > limit:
                want[e, week(k)] = (n, round(mean, 9), round(limit, 9))
    assert want and {(r.entity, r.week_start): (r.cases, round(r.baseline_mean, 9), round(r.threshold, 9)) for r in got.collect()} == want


def test_cases_equal_to_the_threshold_raise_no_alert(spark):
    rows = [("a", week(0), 4), ("a", week(1), 4), ("a", week(2), 4), ("a", week(53), 4)]
    assert sv.outbreak_weeks(spark.createDataFrame(rows, "entity string, week_start date, cases long")).count() == 0


def test_nowcast(spark):
    # Weeks 0, 1 and 2, seen at the start of week 3: (week, weeks until arrival, lines)
    parts = [(0, 0, 4), (0, 1, 4), (0, 2, 2), (0, 9, 1), (1, 0, 6), (1, 1, 2), (1, 3, 5), (2, 0, 5), (2, -1, 1)]
    rows = [(week(w) + dt.timedelta(days=6), dt.datetime.combine(week(w + d), dt.time(5))) for w, d, n in parts for _ in range(n)]
    got = sv.nowcast(spark.createDataFrame(rows, "obs_date date, received_at timestamp_ntz"), str(week(3)))
    first, second = (8 + 8) / (4 + 6), 10 / 8
    want = [(week(0), 10, 10.0, 11), (week(1), 8, 8 * second, 13), (week(2), 6, 6 * first * second, 6)]
    assert [(a, b, round(c, 9), d) for a, b, c, d in sorted(map(tuple, got.collect()))] == [(a, b, round(c, 9), d) for a, b, c, d in want]
