"""The folder gate, the name register, the corrections log, the restatement and the forecast on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from courtstat.functions.values import date_in
from courtstat.operators.analysis import player_season_analysis
from courtstat.operators.corrections import stat_corrections_log
from courtstat.operators.forecast import next_season_scoring_forecast
from courtstat.operators.restatement import season_restatement
from courtstat.plans.register import NameRegister, with_namesakes
from frames import rows_of

FORMATS = ["yyyy-MM-dd", "MMM dd, yyyy"]


def test_date_formats(spark):
    texts = ["2022-03-09", "MAR 09, 2022", "mar 09, 2022", "2021-02-30", "09/03/2022", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    day = dt.date(2022, 3, 9)
    assert [r[0] for r in df.select(date_in("d", FORMATS)).collect()] == [day, day, day, None, None, None, None]
    assert [r[0] for r in df.select(date_in("d", ["dd/MM/yyyy"])).collect()] == [None] * 4 + [day, None, None]


def test_names_keep_their_ids(spark, tmp_path):
    register = NameRegister(str(tmp_path / "names"))
    names = lambda *texts: spark.createDataFrame([(t,) for t in texts], "any string")
    assert register.read(spark).count() == 0
    assert register.add(names("José Vidal", "Jose Vidal", "Al Ba Jr.", None, "Al Ba Jr.", "")) == 4
    before = {r["name_text"]: r["player_id"] for r in register.read(spark).collect()}
    assert before["José Vidal"] == before["Jose Vidal"] and len(set(before.values())) == 3
    assert register.add(names("JOSE  VIDAL (knee, out)", "New Man", "al ba jr")) == 3
    after = {r["name_text"]: r["player_id"] for r in register.read(spark).collect()}
    assert before.items() <= after.items() and len(set(after.values())) == 4
    assert after["JOSE  VIDAL (knee, out)"] == before["José Vidal"] and after["al ba jr"] == before["Al Ba Jr."]
    assert register.add(names("New Man", "Jose Vidal")) == 0
    assert {r["name_text"]: r["player_id"] for r in register.read(spark).collect()} == after

    rows = [("José Vidal", "2001-11-02", "AAA"), ("JOSE  VIDAL (knee, out)", "NOV 02, 2001", "BBB"), ("New Man", "2001-11-02", "AAA"), ("New Man", "2001-11-03", "BBB")]
    told = with_namesakes(register.read(spark), spark.createDataFrame(rows, "PLAYER_NAME string, GAME_DATE string, Team string"))
    assert {r["name_text"] for r in told.where("has_namesakes").collect()} == {"José Vidal", "Jose Vidal", "JOSE  VIDAL (knee, out)"}
    assert told.count() == 7


def test_published_side_of_the_restatement_is_the_published_table(spark, data_root):
    rows = spark.read.parquet(str(data_root / "odd" / "box_scores.parquet"))
    got = season_restatement(rows).agg(F.sum("published_rows"), F.sum("published_points")).first()
    table = player_season_analysis(rows).where("PLAYER_NAME IS NOT NULL AND Season IS NOT NULL")
    assert tuple(got) == pytest.approx(tuple(table.agg(F.count("*"), F.sum("TotalPoints")).first()))


def test_forecast_beats_the_last_season_and_knows_nothing_of_the_next(spark, data_root):
    table = player_season_analysis(spark.read.parquet(str(data_root / "sf0.01" / "box_scores.parquet")))
    got = next_season_scoring_forecast(table, "2021-22").toPandas()
    error = lambda c: (got[c] - got["actual_ppg"]).abs().mean()
    assert len(got) > 100 and error("predicted_ppg") < error("last_ppg")
    other = table.withColumn("PPG", F.when(F.col("Season") >= "2021", F.lit(50.0)).otherwise(F.col("PPG")))
    columns = ["PLAYER_NAME", "last_ppg", "predicted_ppg"]
    changed = next_season_scoring_forecast(other, "2021-22").toPandas()
    assert rows_of(changed[columns].round(6)) == rows_of(got[columns].round(6))
