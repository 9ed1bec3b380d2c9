"""Laws of the line-level jobs: idempotent de-duplication, order-free upserts, complete splits of lines."""

import random

from pyspark.sql import functions as F

from epipanel.plans import notifications as nt
from epipanel.sources.tables import read_table
from epipanel.streaming.incremental import notification_load


def test_dedupe_is_idempotent(spark, sf_odd):
    lines = read_table(spark, sf_odd, "case_notifications")
    once = nt.distinct_lines(lines)
    twice = nt.distinct_lines(once)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_upsert_in_any_batch_split_gives_same_table(spark, sf_odd):
    lines = read_table(spark, sf_odd, "case_notifications")
    whole = nt.current_versions(lines)
    tagged = lines.withColumn("batch", (F.rand(11) * 4).cast("int"))
    current = None
    for b in random.Random(5).sample(range(4), 4):
        part = tagged.where(F.col("batch") == b).drop("batch")
        current = nt.current_versions(part if current is None else current.unionByName(part)).cache()
    assert current.count() == whole.count()
    assert current.exceptAll(whole).count() == 0


def test_clean_plus_quarantine_is_every_line(spark, sf_odd):
    lines = read_table(spark, sf_odd, "case_notifications")
    assert nt.clean_cases(lines).count() + nt.quarantine(lines).count() == lines.count()


def test_incremental_load_rerun_changes_nothing(spark, sf_small, tmp_path):
    lines = read_table(spark, sf_small, "case_notifications")
    state = str(tmp_path / "state")
    notification_load(spark, lines, state, "2023-06-01 00:00:00")
    a = notification_load(spark, lines, state, "9999-12-31 00:00:00").collect()
    b = notification_load(spark, lines, state, "9999-12-31 00:00:00").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == nt.current_versions(lines).count()
