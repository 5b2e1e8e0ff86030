"""Reading the export's CSV files, the guards, and the publishing job."""

from __future__ import annotations

import warnings

import pytest
from courtstat.operators.analysis import player_season_analysis
from courtstat.plans.jobs import season_analysis_job
from courtstat.sources.sinks import parquet_overwrite, register_table


def test_a_republished_table_shows_its_present_columns(spark, tmp_path):
    for columns in (["a", "b"], ["a"]):
        parquet_overwrite(spark.createDataFrame([(1, 2)], "a int, b int").select(*columns), str(tmp_path / "t"))
        assert register_table(spark, "republished", str(tmp_path / "t")).columns == columns
    spark.sql("DROP TABLE republished")
