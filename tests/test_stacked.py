"""The stacked panel against a brute-force pandas rendering of the stacked layout."""

import math

import numpy as np
import pandas as pd

from epipanel.jobs.panel import reference_order_panel
from epipanel.plans.weather import MEAN_COLUMNS
from epipanel.sources.tables import MEASURES


def brute_force(spark, tables_dir):
    from epipanel.plans import attributes as attr
    from epipanel.plans import notifications as nt
    from epipanel.plans import weather as wt
    from epipanel.sources.tables import read_table

    typed = wt.typed_readings(read_table(spark, tables_dir, "weather_readings")).toPandas()
    counts = nt.daily_counts(nt.valid_lines(read_table(spark, tables_dir, "case_notifications")),
                             ("source_file", "entity", "obs_date")).toPandas()
    attrs = attr.attributes_by_entity(read_table(spark, tables_dir, "municipalities")).toPandas()
    parts = []
    for _, f in typed.sort_values(["file_name", "line_no"]).groupby("file_name", sort=True):
        f = f.copy()
        for m in MEASURES:
            x = f[m].astype(float)
            f[f"{m}_ma7"] = x.rolling(7, min_periods=1).mean().shift(1)
            f[f"{m}_ma10"] = x.rolling(10, min_periods=1).mean().shift(1)
        parts.append(f[["file_name", "line_no", "entity", "obs_date", *MEAN_COLUMNS]])
    climate = pd.concat(parts, ignore_index=True)
    climate[MEAN_COLUMNS] = climate[MEAN_COLUMNS].bfill().ffill()
    counts = counts.sort_values(["source_file", "entity", "obs_date"])
    merged = climate.merge(counts, on=["entity", "obs_date"], how="left")
    merged["source_file"] = merged["source_file"].fillna("")
    merged = merged.sort_values(["file_name", "line_no", "source_file"], kind="stable").reset_index(drop=True)
    merged = merged.merge(attrs, on="entity", how="left")
    merged["cases"] = merged["cases"].fillna(0)
    merged = merged.fillna(0)
    for k in (2, 4, 7):
        merged[f"lag_{k}"] = merged["cases"].shift(k)
    merged["label"] = merged["cases"].shift(-1)
    merged["position"] = np.arange(1, len(merged) + 1)
    return merged.dropna(subset=["lag_7", "label"])


def test_stacked_panel_matches_brute_force(spark, sf_small):
    got = reference_order_panel(spark, sf_small).toPandas().sort_values("position").reset_index(drop=True)
    exp = brute_force(spark, sf_small).reset_index(drop=True)
    assert len(got) == len(exp)
    assert list(got["position"]) == list(exp["position"])
    for c in ["lag_2", "lag_4", "lag_7", "label", *MEAN_COLUMNS, "saneamento_pct"]:
        for a, b in zip(got[c], exp[c]):
            assert math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9), c


def test_small_blocks_give_same_panel(spark, sf_small, monkeypatch):
    from epipanel.plans import stacked

    monkeypatch.setattr(stacked, "BLOCK_ROWS", 16)
    monkeypatch.setattr(stacked.per_file_means, "__defaults__", (16,))
    monkeypatch.setattr(stacked.fill_stacked, "__defaults__", (16,))
    got = reference_order_panel(spark, sf_small).toPandas().sort_values("position").reset_index(drop=True)
    exp = brute_force(spark, sf_small).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in ["lag_7", "label", *MEAN_COLUMNS]:
        for a, b in zip(got[c], exp[c]):
            assert math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9), c
