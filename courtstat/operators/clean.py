"""Typing and de-duplication of raw box-score rows.

Everything is one projection over the raw strings, so the whole cleaning step
fuses with the scan in a single code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstat.functions.values import date_in, read_number, safe_ratio
from courtstat.schema import BOX_SCORE_COLUMNS, STAT_COLUMNS, has_columns, warn

#: Control characters that part the fields of a packed row, and that stand for them inside a field.
BETWEEN, MARK = "\x1f", "\x1b"


def cast_numeric(df: DataFrame, columns: list[str] = STAT_COLUMNS) -> DataFrame:
    """Read the stat columns as doubles in place; unreadable text becomes NULL."""
    present = [c for c in columns if c in df.columns]
    for c in columns:
        if c not in df.columns:
            warn(f"numeric cast of {c} omitted: column missing")
    return df.withColumns({c: read_number(c) for c in present}) if present else df


def parse_game_date(df: DataFrame, formats: Sequence[str] = ("yyyy-MM-dd",)) -> DataFrame:
    """Append GAME_DATE_CONV, the game date in the first format that reads it, else NULL."""
    if not has_columns(df, ["GAME_DATE"], "GAME_DATE_CONV"):
        return df
    return df.withColumn("GAME_DATE_CONV", date_in("GAME_DATE", formats))


def game_fg_pct(df: DataFrame) -> DataFrame:
    """Append FG_PCT_CALC = FGM / FGA of one game, guarded; FG_PCT is kept."""
    if not has_columns(df, ["FGM", "FGA"], "FG_PCT_CALC"):
        return df
    return df.withColumn("FG_PCT_CALC", safe_ratio("FGM", "FGA"))


def clean_box_scores(raw: DataFrame, date_formats: Sequence[str] = ("yyyy-MM-dd",)) -> DataFrame:
    """Typed box scores: 20 stats as doubles, parsed date, recomputed FG share."""
    return raw.transform(cast_numeric).transform(parse_game_date, date_formats).transform(game_fg_pct)


def _packed(columns: Sequence[str]) -> Column:
    """The texts of `columns` as one text that no other row has: fields end at BETWEEN, NULL is a mark of its own."""
    plain = lambda c: F.replace(F.replace(F.col(c), F.lit(MARK), F.lit(MARK + "0")), F.lit(BETWEEN), F.lit(MARK + "1"))
    return F.concat_ws(BETWEEN, *(F.coalesce(plain(c), F.lit(MARK + "2")) for c in columns))


def _unpacked(packed: Column, columns: Sequence[str]) -> list[Column]:
    fields = F.transform(
        F.split(packed, BETWEEN, -1),
        lambda x: F.when(x != MARK + "2", F.replace(F.replace(x, F.lit(MARK + "1"), F.lit(BETWEEN)), F.lit(MARK + "0"), F.lit(MARK))),
    )
    return [fields[i].alias(c) for i, c in enumerate(columns)]


def dedup_box_scores(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all 29 columns equal, NULL equal to NULL).

    Each row is one packed text while it moves, a quarter of the memory that 29 fields
    take. Spark drops repeats before the shuffle too, so a heavily repeated row moves
    only once per task.
    """
    cols = [c for c in BOX_SCORE_COLUMNS if c in raw.columns]
    rows = raw.select(_packed(cols).alias("row")).distinct()
    return rows.select(*_unpacked(F.col("row"), cols))


def row_copies(raw: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """`columns` of each distinct raw row and its number of `copies`, for steps that need few of its fields.

    Rows are told apart by these columns and 128 bits of the SHA-256 of all fields, so
    the other fields don't move. With `by`, some of `columns`, rows are dealt to tasks by
    these, so that later steps on them need no shuffle of their own.
    """
    cols = [c for c in BOX_SCORE_COLUMNS if c in raw.columns]
    digest = F.unhex(F.substring(F.sha2(_packed(cols), 256), 1, 32)).alias("digest")
    rows = raw.select(*columns, digest)
    return (rows.repartition(*by) if by else rows).groupBy(*columns, "digest").agg(F.count("*").alias("copies")).drop("digest")


def distinct_rows(raw: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """`columns` of each distinct raw row, as often as rows that differ elsewhere share them."""
    return row_copies(raw, columns, by).drop("copies")
