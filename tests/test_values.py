"""Reading numbers, dates, ids, seasons and dollar amounts from text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from courtstat.functions.values import (
    NUMBER_PATTERN,
    game_date,
    iso_date,
    padded_game_id,
    read_number,
    safe_ratio,
    season_label,
    whole_dollars,
)


def _select(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(df.v)).collect()]


def _expected_number(text):
    if text is None or not re.fullmatch(NUMBER_PATTERN, text):
        return None
    return float(text.strip())


FIXED = ["12", "12.0", " 7 ", "1e2", "-3", "+4", ".5", "5.", "DNP", "29:02", "1,000", "", "  ",
         "NaN", "Infinity", "1d", "1f", "0x10", "1e", "1.2.3", "+-1", "1 2", None, "DNP - Coach's Decision"]


def test_read_number_fixed_cases(spark):
    got = _select(spark, FIXED, read_number)
    assert got == [_expected_number(v) for v in FIXED]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- dDfxNaI", max_size=6), min_size=1, max_size=40))
def test_read_number_accepts_exactly_plain_decimals(spark, texts):
    assert _select(spark, texts, read_number) == [_expected_number(t) for t in texts]


def test_safe_ratio_branches(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (None, 2.0), (1.0, 0.0), (1.0, -1.0), (1.0, None), (None, None)], "n double, d double"
    )
    got = [r[0] for r in df.select(safe_ratio("n", "d")).collect()]
    assert got == [0.5, None, 0.0, 0.0, 0.0, 0.0]


def test_dates(spark):
    texts = ["2022-03-09", "MAR 09, 2022", "mar 9, 2022", "2021-02-30", "FOO 01, 2020", "2022/03/09", None]
    assert _select(spark, texts, iso_date) == [dt.date(2022, 3, 9), None, None, None, None, None, None]
    assert _select(spark, texts, game_date) == [
        dt.date(2022, 3, 9), dt.date(2022, 3, 9), dt.date(2022, 3, 9), None, None, None, None,
    ]


def test_padded_ids(spark):
    assert _select(spark, ["22100017", "0022100017", "12345678901", None], padded_game_id) == [
        "0022100017", "0022100017", "12345678901", None,
    ]


def test_season_labels(spark):
    assert _select(spark, [2021, 1999, 2009, None], season_label, "int") == ["2021-22", "1999-00", "2009-10", None]


def test_whole_dollars(spark):
    texts = ["$12,460,030", "12460030", "N/A", None, "$1,2", "12.5", "$$5"]
    assert _select(spark, texts, whole_dollars) == [12460030, 12460030, None, None, 12, None, None]
