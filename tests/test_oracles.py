"""Each job against the DuckDB statement that states what it returns.

Runs over the small tables with nulls, repeated rows and repeated keys.
"""

import pytest
from epipanel.jobs import notifications as notification_jobs
from epipanel.jobs import panel as panel_jobs
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["daily_case_counts", "build_training_set"])
def test_job_matches_statement_mid_scale(spark, sf_mid, name):
    module = notification_jobs if name == "daily_case_counts" else panel_jobs
    assert_same(getattr(module, name)(spark, sf_mid), sf_mid, getattr(module, name.upper() + "_SQL"))
