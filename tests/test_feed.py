"""The daily feed: line parsing, quarantine, latest deliveries, ingestion and merges."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtstat.operators.analysis import player_season_analysis
from courtstat.operators.clean import clean_box_scores
from courtstat.plans import jobs
from courtstat.sources.tables import box_scores, work_area


def parse_line(text):
    """Brute-force CSV splitter: returns the fields, or None for an unclosed quote."""
    fields, cur, i, quoted, at_start = [], [], 0, False, True
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and at_start:
            quoted = True
            at_start = False
        elif ch == ",":
            fields.append("".join(cur))
            cur, at_start = [], True
        else:
            cur.append(ch)
            at_start = False
        i += 1
    if quoted:
        return None
    fields.append("".join(cur))
    return fields


def test_partition_overwrite_touches_only_batch_seasons(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    typed = clean_box_scores(box_scores(spark, data_dir))
    path = work_area(spark, "parts-test") + "/box"
    jobs.overwrite_season_partitions(typed, path)
    local = path.removeprefix("file:")
    before = {d: os.listdir(os.path.join(local, d)) for d in os.listdir(local) if d.startswith("Season=")}
    batch = typed.where(F.col("Season") == "2021-22").limit(5)
    jobs.overwrite_season_partitions(batch, path)
    after = {d: os.listdir(os.path.join(local, d)) for d in os.listdir(local) if d.startswith("Season=")}
    changed = {d for d in before if before[d] != after.get(d)}
    assert changed == {"Season=2021-22"}
    back = jobs.read_season_partitioned(spark, path, typed.columns)
    assert back.columns == typed.columns
    assert back.count() == typed.where(F.col("Season").isNull() | (F.col("Season") != "2021-22")).count() + 5
    assert back.where(F.col("Season").isNull()).count() == typed.where(F.col("Season").isNull()).count()
