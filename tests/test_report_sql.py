"""Every report with a SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from courtstat.plans import jobs, reports
from courtstat.plans.report_sql import oracle_queries
from frames import assert_same, duck

NAMES = sorted(oracle_queries())


def _query(name):
    return getattr(reports, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, data_root, scale, name):
    data_dir = str(data_root / scale)
    con = duck(data_dir)
    assert_same(_query(name)(spark, data_dir), con, oracle_queries()[name], f"{name}@{scale}")
