"""Publishing a whole folder of box-score CSV files, or nothing of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtstat.functions.values import date_in
from courtstat.operators.clean import clean_box_scores
from courtstat.schema import BOX_SCORE_COLUMNS, BOX_SCORE_SCHEMA, warn
from courtstat.sources.csv import field_count
from courtstat.sources.sinks import parquet_overwrite
from courtstat.sources.tables import checkpointed


def folder_manifest(spark: SparkSession, path: str, date_formats: Sequence[str]) -> DataFrame:
    """(file, Season, fields, data_rows, accepted, first_game, last_game, unreadable_dates): one row per CSV file below `path`.

    A file's width is that of its header; only files as wide as the export are accepted.
    `Season` is the smallest that its rows name. Dates are read in the given formats, and
    are NULL for rejected files, whose columns have no names. Empty lines don't count,
    and an empty file has no fields. All figures come from one scan with a partial
    aggregate in each task, so a file of any size is shared out.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        "value",
    )
    row = F.from_csv("value", BOX_SCORE_SCHEMA, {"escape": '"'})
    rows = lines.where("value != ''").select("file", "place", "value", row.alias("row"))
    data = F.coalesce(F.col("row.Season") != "Season", F.lit(True))
    date = date_in("row.GAME_DATE", date_formats)
    found = rows.groupBy("file").agg(
        F.min(F.when(data, F.col("row.Season"))).alias("Season"),
        F.min_by("value", "place").alias("header"),
        (F.count("*") - 1).alias("data_rows"),
        F.min(date).alias("first_game"),
        F.max(date).alias("last_game"),
        (F.count(F.when(date.isNull(), 1)) - 1).alias("unreadable_dates"),
    )
    accepted = F.col("fields") == len(BOX_SCORE_COLUMNS)
    if_accepted = [F.when(accepted, F.col(c)).alias(c) for c in ("first_game", "last_game", "unreadable_dates")]
    return found.withColumn("fields", field_count(F.col("header"))).select(
        "file", "Season", "fields", "data_rows", accepted.alias("accepted"), *if_accepted
    )


def publish_folder(spark: SparkSession, path: str, output: str, date_formats: Sequence[str]) -> DataFrame:
    """Writes the typed rows of all CSV files below `path` to `output` if every file is accepted; gives the manifest.

    Otherwise `output` stays as it was, and a warning names each rejected file.
    """
    manifest = checkpointed(folder_manifest(spark, path, date_formats))
    rejected = manifest.where("NOT accepted").select("file", "fields")
    for r in rejected.toLocalIterator():
        warn(f"{r['file']} has {r['fields']} fields instead of {len(BOX_SCORE_COLUMNS)}; the folder is not published")
    if rejected.isEmpty():
        rows = spark.read.option("recursiveFileLookup", True).csv(path, header=True, schema=BOX_SCORE_SCHEMA, enforceSchema=True, escape='"')
        parquet_overwrite(clean_box_scores(rows, date_formats), output)
    return manifest
