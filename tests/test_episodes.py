"""Episodes of continuing transmission, kept over deliveries, restarts and late lines."""

import datetime as dt
import random
from collections import Counter

from epipanel.sources.tables import SCHEMAS
from epipanel.streaming.episodes import episodes, late_lines, run_available

START = dt.date(2023, 1, 1)


def expected_episodes(lines):
    days = Counter((e, d) for e, d, r in lines if (r - d).days <= 30)
    found = []
    for e, d in sorted(days):
        if not found or found[-1][0] != e or (d - found[-1][2]).days > 14:
            found.append([e, d, d, 0, 0])
        found[-1][2:] = [d, found[-1][3] + 1, found[-1][4] + days[e, d]]
    return found


def deliver(spark, folder, k, lines):
    rows = [(n, "f.csv", d.strftime("%Y%m%d"), None, e, None, None, dt.datetime.combine(r, dt.time(12)), None) for n, (e, d, r) in enumerate(lines)]
    spark.createDataFrame(rows, SCHEMAS["case_notifications"]).write.parquet(f"{folder}/landing/part_{k}")
    run_available(spark, f"{folder}/landing/part_*", f"{folder}/out", f"{folder}/checkpoint")


def test_deliveries_in_any_slices_give_the_episodes_of_all_lines(spark, tmp_path):
    rng = random.Random(4)
    lines = []
    for _ in range(260):
        day = START + dt.timedelta(rng.randrange(500))
        lines.append((rng.choice("abc"), day, day + dt.timedelta(rng.choice([-3, 0, 1, 9, 29, 30, 31, 200]))))
    lines.sort(key=lambda line: line[2])
    cuts = [0, 70, 71, 160, 260]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        deliver(spark, tmp_path, k, lines[a:b])
        got = sorted(map(list, episodes(spark, f"{tmp_path}/out").collect()))
        assert got == expected_episodes(lines[:b])
    assert late_lines(spark, f"{tmp_path}/out").count() == sum((r - d).days > 30 for _, d, r in lines)
    # Old episodes are closed, so what the next delivery reads stays small.
    kept = spark.read.parquet(f"{tmp_path}/out/pieces/batch_id=3").where("open = 'true'")
    assert kept.count() < 40 and len(got) > 20


def test_line_between_two_episodes_joins_them(spark, tmp_path):
    day = lambda n: START + dt.timedelta(n)
    deliver(spark, tmp_path, 0, [("a", day(0), day(0)), ("a", day(20), day(20))])
    assert episodes(spark, f"{tmp_path}/out").count() == 2
    deliver(spark, tmp_path, 1, [("a", day(10), day(25))])
    assert [tuple(r) for r in episodes(spark, f"{tmp_path}/out").collect()] == [("a", day(0), day(20), 3, 3)]


def test_deliveries_without_countable_lines(spark, tmp_path):
    late = ("a", START, START + dt.timedelta(99))
    deliver(spark, tmp_path, 0, [late])
    deliver(spark, tmp_path, 1, [late])
    assert episodes(spark, f"{tmp_path}/out").count() == 0 and late_lines(spark, f"{tmp_path}/out").count() == 2
